SELECT *, (sum(massa) OVER (PARTITION BY period, cod_ibge))::DECIMAL(18, 2) AS massa_total,
       CASE WHEN pop_total >= 100000 THEN '100k_mais' WHEN pop_total >= 20000 THEN '20k_100k'
            WHEN pop_total >= 5000 THEN '5k_20k' WHEN pop_total IS NOT NULL THEN 'ate_5k' END AS porte,
       if(pop_total > 0, massa_total::DOUBLE / pop_total, NULL) AS massa_per_capita,
       if(massa_total > 0, (massa * 100)::BIGINT / (massa_total * 100)::BIGINT, NULL) AS part,
       if(base_n > 0, base_massa::DOUBLE / base_n, NULL) AS medio,
       if(pop_adulta > 0, 100 * n / pop_adulta, NULL) AS por100,
       if(n > 0, massa, 0) AS counted_massa, if(n > 0, coalesce(part, 0), 0) AS counted_part
FROM (
    SELECT *, unnest([1, 2, 3, 4]) AS line_no, unnest([2, 3, 1, 4]) AS circle_no,
           unnest(['salario_privado', 'salario_publico', 'previdencia', 'bolsa_familia']) AS linha,
           unnest(['vinculos', 'vinculos', 'beneficios', 'familias']) AS unidade,
           unnest([salario_privado_n, salario_publico_n, previdencia_n, bolsa_familia_n]) AS n,
           unnest([salario_privado_massa, salario_publico_massa, previdencia_massa, bolsa_familia_massa]) AS massa,
           unnest([salario_privado_base_n, salario_publico_base_n, previdencia_n, bolsa_familia_n]) AS base_n,
           unnest([salario_privado_base_massa, salario_publico_base_massa, previdencia_massa, bolsa_familia_massa])
               AS base_massa
    FROM assemble_panel
)

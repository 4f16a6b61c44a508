SELECT period, cod_ibge, nome, uf, regiao, pop_total, pop_adulta,
       coalesce(COLUMNS('^salario_privado_(n|massa)$'), 0), COLUMNS('^salario_privado_base_'),
       coalesce(COLUMNS('^salario_publico_(n|massa)$'), 0), COLUMNS('^salario_publico_base_'),
       coalesce(COLUMNS('^salario_publico_(municipal|estadual|federal)_'), 0),
       coalesce(qtde, 0) AS previdencia_n, coalesce(valor, 0) AS previdencia_massa,
       coalesce(familias_ref, 0) AS bolsa_familia_n, coalesce(valor_ref, 0) AS bolsa_familia_massa,
       familias_comp AS bolsa_familia_n_competencia, valor_comp AS bolsa_familia_massa_competencia,
       tam_medio_familia, media_pessoas_pbf, pessoas_pbf AS bolsa_familia_pessoas,
       familias AS cadunico_familias, pessoas AS cadunico_pessoas
FROM (
    SELECT *, period[:4] AS ano
    FROM (SELECT unnest((SELECT list(period) FROM payment_periods)) AS period, * FROM place_dimension)
)
LEFT JOIN population_by_place USING (ano, cod_ibge)
LEFT JOIN hybrid_payroll USING (ano, cod_ibge)
LEFT JOIN (
    SELECT period, cod_ibge, sum(qtde)::BIGINT AS qtde, sum(valor)::DECIMAL(18, 2) AS valor
    FROM benefits_by_type GROUP BY ALL
) USING (period, cod_ibge)
LEFT JOIN welfare_two_bases USING (period, cod_ibge)
LEFT JOIN household_profile USING (period, cod_ibge)

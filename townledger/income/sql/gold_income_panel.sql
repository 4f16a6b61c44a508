SELECT assemble_panel.*, massa_total, massa_per_capita,
       l[1].part AS salario_privado_part, l[1].medio AS salario_privado_medio, l[1].por100 AS salario_privado_por100,
       l[2].part AS salario_publico_part, l[2].medio AS salario_publico_medio, l[2].por100 AS salario_publico_por100,
       l[3].part AS previdencia_part, l[3].medio AS previdencia_medio, l[3].por100 AS previdencia_por100,
       l[4].part AS bolsa_familia_part, l[4].medio AS bolsa_familia_medio, l[4].por100 AS bolsa_familia_por100, porte
FROM assemble_panel
JOIN (
    SELECT period, cod_ibge, massa_total, massa_per_capita, porte,
           list(struct_pack(part, medio, por100) ORDER BY line_no) AS l
    FROM place_lines GROUP BY ALL
) USING (period, cod_ibge)

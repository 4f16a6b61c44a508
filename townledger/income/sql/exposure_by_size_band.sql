SELECT period, porte, measure, row_number() OVER (band ORDER BY part DESC, nome, cod_ibge)::INT AS rank_no,
       cod_ibge, nome, uf, massa, part, count(*) OVER band AS n_ranked, median(part) OVER band AS median_part
FROM (
    SELECT *, (massa * 100)::BIGINT / (massa_total * 100)::BIGINT AS part
    FROM (
        SELECT period, porte, cod_ibge, nome, uf, massa_total, linha AS measure, n, massa FROM place_lines
        UNION
        SELECT period, porte, cod_ibge, nome, uf, massa_total, 'salario_publico_municipal',
               salario_publico_municipal_n, salario_publico_municipal_massa
        FROM place_lines
    )
    WHERE porte IS NOT NULL AND massa_total > 0 AND n > 0
)
WINDOW band AS (PARTITION BY period, porte, measure)
QUALIFY rank_no <= 50

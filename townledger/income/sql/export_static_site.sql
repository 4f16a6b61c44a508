SELECT period, cod_ibge, seq, nome, uf, pop, porte, massa_total, massa_per_capita,
       (count(*) - count(n))::INT AS n_suppressed
FROM publish_place_documents
JOIN (SELECT period, id AS cod_ibge, seq, nome, uf, pop, porte FROM publish_place_index) USING (period, cod_ibge)
GROUP BY ALL

SELECT lookup_id, cod_ibge, row_number() OVER (PARTITION BY lookup_id ORDER BY part DESC, nome, cod_ibge)::INT
           AS rank_no,
       cod_ibge = target AS is_target, count(*) OVER (PARTITION BY lookup_id) AS n_ranked,
       nome, uf, pop_total, part, massa, massa_per_capita
FROM lookup_peers
JOIN (SELECT period, cod_ibge, linha AS leader FROM rank_lines_in_place WHERE rank_no = 1) USING (period, cod_ibge)
JOIN places ON id = cod_ibge
WHERE foco IS NULL OR foco IN (uf, regiao, leader)
QUALIFY rank_no <= if(expandido, 50, 10) OR is_target

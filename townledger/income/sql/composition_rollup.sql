SELECT period, escopo, area, linha, count(*) FILTER (n > 0) AS n_places, sum(n)::BIGINT AS n,
       sum(massa)::DECIMAL(18, 2) AS massa,
       if(sum(sum(massa)) OVER whole > 0, sum(massa)::DOUBLE / sum(sum(massa)) OVER whole, NULL) AS part,
       sum(base_massa)::DOUBLE / nullif(sum(base_n), 0) AS medio,
       100 * sum(n) FILTER (pop_adulta > 0) / sum(pop_adulta) FILTER (pop_adulta > 0) AS por100
FROM place_lines JOIN place_areas USING (cod_ibge)
GROUP BY period, escopo, area, linha
WINDOW whole AS (PARTITION BY period, escopo, area)

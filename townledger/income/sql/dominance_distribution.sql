SELECT period, escopo, area, linha, count(runner_up) AS n_places,
       100 * n_places / sum(n_places) OVER (PARTITION BY period, escopo, area) AS pct,
       row_number() OVER (PARTITION BY period, escopo, area ORDER BY n_places DESC, line_no)::INT AS rank_no
FROM place_lines LEFT JOIN dominant_line USING (period, cod_ibge, linha) JOIN place_areas USING (cod_ibge)
WHERE massa_total != 0
GROUP BY period, escopo, area, linha, line_no

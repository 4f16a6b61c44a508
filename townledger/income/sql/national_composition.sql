SELECT linha, period, unidade, n, massa, part, n_places
FROM composition_rollup JOIN (SELECT DISTINCT linha, unidade FROM place_lines) USING (linha)
WHERE escopo = 'todos'

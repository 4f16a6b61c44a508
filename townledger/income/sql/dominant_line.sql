SELECT period, cod_ibge, linha, counted_massa AS massa, lead(linha) OVER ranked AS runner_up,
       (counted_massa - lead(counted_massa) OVER ranked)::DECIMAL(18, 2) AS margin
FROM place_lines
WHERE massa_total != 0
WINDOW ranked AS (PARTITION BY period, cod_ibge ORDER BY counted_massa DESC, line_no)
QUALIFY row_number() OVER ranked = 1

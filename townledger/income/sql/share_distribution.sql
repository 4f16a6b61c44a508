SELECT *, bin_no / 20 AS from_part,
       100 * sum(n_places) OVER (band ORDER BY bin_no) / sum(n_places) OVER band AS cumulative_pct
FROM (
    SELECT period, porte, linha, len(list_filter(range(1, 20), lambda i: 20 * massa >= i * massa_total))::INT AS bin_no,
           count(*) AS n_places, sum(pop_total)::BIGINT AS population
    FROM line_indicators WHERE n > 0 AND massa_total > 0 AND porte IS NOT NULL
    GROUP BY period, porte, linha, bin_no
)
WINDOW band AS (PARTITION BY period, porte, linha)

SELECT period, cod_ibge, linha, counted_part AS part,
       count(*) OVER (PARTITION BY period, linha ORDER BY counted_part RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
           AS n_below,
       count(*) OVER (PARTITION BY period, linha) AS n_places, 100 * n_below / n_places AS percentile
FROM place_lines WHERE massa_total != 0

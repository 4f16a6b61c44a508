WITH led AS (
    SELECT period, cod_ibge, l.linha, n, l.massa, d.linha AS leader, dense_rank() OVER (ORDER BY period) AS step
    FROM place_lines l LEFT JOIN dominant_line d USING (period, cod_ibge)
)
SELECT now.period, cod_ibge, linha, was.period AS previous_period,
       CASE WHEN now.n > 0 AND was.n > 0 THEN 'both' WHEN now.n > 0 THEN 'appeared' WHEN was.n > 0 THEN 'vanished'
            ELSE 'neither' END AS status,
       if(status = 'both', now.n - was.n, NULL) AS n_change,
       if(status = 'both', now.massa - was.massa, NULL)::DECIMAL(18, 2) AS massa_change,
       if(was.massa > 0, 100 * massa_change::DOUBLE / was.massa, NULL) AS massa_change_pct,
       now.leader != was.leader AS dominant_changed
FROM led now JOIN led was USING (cod_ibge, linha)
WHERE now.step = was.step + 1

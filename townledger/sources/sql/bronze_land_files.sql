WITH RECURSIVE arrivals AS (
    SELECT file_id, feed, competencia AS period, file_name, octet_length(content) AS n_bytes,
           coalesce(declared_bytes, 0) AS declared,
           row_number() OVER (PARTITION BY feed, competencia, file_name ORDER BY landed_at, file_id) AS turn
    FROM landed_files
), walk AS (
    SELECT feed, period, file_name, 0::BIGINT AS turn, NULL::VARCHAR AS outcome, NULL::BIGINT AS held
    FROM arrivals WHERE turn = 1
    UNION ALL
    SELECT feed, period, file_name, a.turn,
           CASE WHEN declared NOT IN (0, n_bytes) THEN 'incomplete' WHEN held IS NULL THEN 'stored'
                WHEN declared IN (0, held) THEN 'skipped' ELSE 'replaced' END AS verdict,
           if(verdict IN ('stored', 'replaced'), n_bytes, held)
    FROM walk w JOIN arrivals a USING (feed, period, file_name)
    WHERE a.turn = w.turn + 1
)
SELECT file_id, feed, period, file_name, n_bytes, outcome,
       turn IS NOT DISTINCT FROM
           max(turn) FILTER (outcome IN ('stored', 'replaced')) OVER (PARTITION BY feed, period, file_name) AS is_held
FROM arrivals JOIN walk USING (feed, period, file_name, turn)

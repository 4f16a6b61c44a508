WITH cells AS (
    SELECT 'jobs' AS feed, ano AS period, field, raw
    FROM job_records UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE ano)))
    UNION ALL
    SELECT 'benefits', competencia, field, raw
    FROM benefits UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE competencia)))
    UNION ALL
    SELECT 'instalments', mes_competencia, field, raw
    FROM instalments UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE mes_competencia)))
), examined AS (
    SELECT *, nullif(trim(raw, ' '), '') AS filled, dense_rank() OVER (PARTITION BY feed ORDER BY period) AS period_no,
           regexp_replace(regexp_replace(filled, '[0-9]+', '9', 'g'), '\p{L}+', 'A', 'g') AS shape
    FROM cells
), commonest AS (
    SELECT feed, period, field, shape AS top_format, count(*) AS n_top
    FROM examined WHERE shape IS NOT NULL GROUP BY feed, period, field, shape
    QUALIFY row_number() OVER (PARTITION BY feed, period, field ORDER BY n_top DESC, shape) = 1
), seen_before AS (
    SELECT DISTINCT feed, field, filled, period_no + 1 AS period_no, true AS was_seen FROM examined
)
SELECT feed, period, field, count(*) AS n_rows, count(*) - count(raw) AS n_null, count(raw) - count(filled) AS n_blank,
       count(*) FILTER (raw != filled) AS n_padded, count(DISTINCT filled) AS n_distinct,
       max(length(filled))::INT AS max_length, top_format, coalesce(n_top, 0) AS n_top_format,
       CASE WHEN period_no > 1 THEN count(DISTINCT filled) FILTER (was_seen IS NULL) END AS n_new
FROM examined
LEFT JOIN commonest USING (feed, period, field)
LEFT JOIN seen_before USING (feed, field, filled, period_no)
GROUP BY feed, period, field, period_no, top_format, n_top

SELECT period, especie, coalesce(r.n, 0) AS record_n, coalesce(r.amount, 0)::DECIMAL(18, 2) AS record_amount,
       coalesce(o.n, 0)::BIGINT AS official_n, coalesce(o.amount, 0)::DECIMAL(18, 2) AS official_amount,
       record_n - official_n AS n_diff, (record_amount - official_amount)::DECIMAL(18, 2) AS amount_diff,
       CASE WHEN o.n IS NULL THEN 'records_only' WHEN r.n IS NULL THEN 'official_only'
            WHEN n_diff = 0 AND amount_diff = 0 THEN 'equal' ELSE 'differs' END AS status
FROM (SELECT period, especie, count(*) AS n, sum(amount) AS amount FROM cleaned_benefits GROUP BY ALL) r
FULL JOIN (SELECT period, especie, sum(n) AS n, sum(amount) AS amount FROM usable_control_rows GROUP BY ALL) o
    USING (period, especie)

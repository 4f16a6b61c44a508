SELECT *, if(sum(amount) OVER state > 0, amount::DOUBLE / sum(amount) OVER state, NULL) AS part
FROM (
    SELECT period, coalesce(uf, '') AS uf,
           CASE WHEN is_dated AND month_due <= period
                THEN date_diff('month', strptime(month_due, '%Y%m'), strptime(period, '%Y%m'))::INT
                    ELSE -1 END AS months_late,
           count(*) AS n_instalments, count(DISTINCT nis) AS n_families,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
    FROM cleaned_instalments GROUP BY ALL
)
WINDOW state AS (PARTITION BY period, uf)

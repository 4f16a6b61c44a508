SELECT *, 100 * (allocated_n + unallocated_n - official_n) / nullif(official_n, 0) AS count_deviation_pct,
       100 * ((allocated_amount + unallocated_amount - official_amount) * 100)::BIGINT
           / nullif(official_amount * 100, 0)::BIGINT AS amount_deviation_pct,
       CASE WHEN official_amount = 0 THEN 'no_control' WHEN abs(amount_deviation_pct) > 1 THEN 'warn' ELSE 'ok' END
           AS status
FROM (
    SELECT period, count(cod_ibge) AS allocated_n,
           coalesce(sum(amount) FILTER (cod_ibge IS NOT NULL), 0)::DECIMAL(18, 2) AS allocated_amount,
           count(*) FILTER (cod_ibge IS NULL) AS unallocated_n,
           coalesce(sum(amount) FILTER (cod_ibge IS NULL), 0)::DECIMAL(18, 2) AS unallocated_amount,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM usable_control_rows WHERE period = b.period) AS official_n,
           (SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM usable_control_rows WHERE period = b.period)
               AS official_amount
    FROM placed_benefits b GROUP BY period
)

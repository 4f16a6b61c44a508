WITH placed AS (FROM placed_benefits WHERE cod_ibge IS NOT NULL AND paid_at IS NOT NULL)
SELECT period, cod_ibge, coalesce(lives.n, 0) AS resident_n,
       coalesce(lives.amount, 0)::DECIMAL(18, 2) AS resident_amount,
       coalesce(paid.n, 0) AS paid_n, coalesce(paid.amount, 0)::DECIMAL(18, 2) AS paid_amount,
       coalesce(at_home, 0) AS local_n, 100 * (paid_n - resident_n) / nullif(resident_n, 0) AS bias_pct
FROM (
    SELECT period, cod_ibge, count(*) AS n, sum(amount) AS amount, count(*) FILTER (paid_at = cod_ibge) AS at_home
    FROM placed GROUP BY ALL
) lives
FULL JOIN (SELECT period, paid_at AS cod_ibge, count(*) AS n, sum(amount) AS amount FROM placed GROUP BY ALL) paid
    USING (period, cod_ibge)

SELECT feed, period, amount, (sum(count(*)) OVER (PARTITION BY feed, period))::BIGINT AS n_readable,
       count(*) AS n_estimate
FROM (
    SELECT 'benefits' AS feed, period, amount FROM cleaned_benefits
    UNION ALL
    SELECT 'instalments', period, amount FROM cleaned_instalments
)
WHERE amount IS NOT NULL
GROUP BY feed, period, amount
QUALIFY 500 * n_estimate >= n_readable

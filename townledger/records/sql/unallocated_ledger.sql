SELECT feed, period, count(*) AS total_rows, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount,
       count(*) FILTER (lost) AS unallocated_rows,
       coalesce(sum(amount) FILTER (lost), 0)::DECIMAL(18, 2) AS unallocated_amount,
       100 * unallocated_rows / total_rows AS unallocated_pct
FROM (
    SELECT 'benefits' AS feed, period, amount, cod_ibge IS NULL AS lost FROM placed_benefits
    UNION ALL
    SELECT 'instalments', period, amount, cod_ibge IS NULL FROM placed_instalments
    UNION ALL
    SELECT 'jobs', ano, remun_dez, id IS NULL OR nat_jur IS NULL
    FROM cleaned_jobs LEFT JOIN places ON cod_mun6 = id[:6] WHERE kept
)
GROUP BY feed, period

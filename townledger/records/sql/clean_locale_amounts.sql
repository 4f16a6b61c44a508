SELECT feed, raw_text,
       try_cast(regexp_extract(translate(trim(raw_text, ' '), ',.', '.'), '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(18, 2))
           AS amount,
       count(*) AS n_rows
FROM (
    SELECT 'benefits' AS feed, vl_liquido AS raw_text FROM benefits
    UNION ALL
    SELECT 'instalments', valor FROM instalments
)
WHERE raw_text IS NOT NULL
GROUP BY ALL

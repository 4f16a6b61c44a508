FROM (
    SELECT competencia AS period, coalesce(regexp_extract(especie, '^ *(\d*)', 1), '') AS especie,
           try_cast(regexp_extract(quantidade, '^ *(\d{1,12}) *$', 1) AS BIGINT) AS n,
           try_cast(regexp_extract(valor, '^ *(-?\d{1,12}(\.\d\d?)?) *$', 1) AS DECIMAL(18, 2)) AS amount
    FROM control_totals WHERE row_no >= 5
)
WHERE n != 0 AND amount != 0

SELECT cod_inss, min(period) AS first_period, max(period) AS last_period, count(*) AS n_periods,
       arg_max(code_place, period) AS cod_ibge, max(period) FILTER (code_place IS NOT NULL) AS linked_period,
       count(*) FILTER (code_place != earlier) AS n_changes
FROM (
    SELECT *, lag(code_place IGNORE NULLS) OVER (PARTITION BY cod_inss ORDER BY period) AS earlier
    FROM (SELECT DISTINCT period, cod_inss, code_place FROM benefit_crosswalk)
)
GROUP BY ALL

WITH fits AS (
    SELECT period, regr_slope(ln(n_benefits), ln(pop_total)) AS slope,
           regr_intercept(ln(n_benefits), ln(pop_total)) AS intercept
    FROM benefits_against_population GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT pop_total) > 1
), fitted AS (
    SELECT period, cod_ibge, pop_total, n_benefits, slope, exp(intercept + slope * ln(pop_total)) AS expected_n,
           n_benefits / expected_n AS ratio
    FROM benefits_against_population LEFT JOIN fits USING (period)
)
SELECT *, coalesce(abs(ln(ratio)) > greatest(3 * sqrt(avg(ln(ratio) ** 2) OVER (PARTITION BY period)), 1e-6), false)
              AS suspect
FROM fitted

SELECT period, count(cod_ibge) AS n_places,
       nullif(corr(pop_total, n_benefits), 'NaN') AS r_raw, nullif(corr(ln(pop_total), ln(n_benefits)), 'NaN') AS r_log
FROM (SELECT DISTINCT period FROM benefits_by_type) LEFT JOIN benefits_against_population USING (period)
GROUP BY ALL

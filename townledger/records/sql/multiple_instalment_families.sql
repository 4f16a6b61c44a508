SELECT nis, month_due AS mes_referencia, count(*) AS n_instalments,
       count(DISTINCT [uf, siafi]) FILTER (uf IS NOT NULL AND siafi IS NOT NULL) AS n_locations,
       count(DISTINCT period) AS n_periods, min(period) AS first_period, max(period) AS last_period,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM cleaned_instalments WHERE nis IS NOT NULL AND is_dated GROUP BY ALL HAVING count(*) >= 2

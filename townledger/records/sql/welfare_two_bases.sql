SELECT period, cod_ibge, count(DISTINCT CASE WHEN month_due = period THEN nis END) AS familias_ref,
       coalesce(sum(CASE WHEN month_due = period THEN amount END), 0)::DECIMAL(18, 2) AS valor_ref,
       count(DISTINCT nis) AS familias_comp, sum(amount)::DECIMAL(18, 2) AS valor_comp
FROM placed_instalments WHERE cod_ibge IS NOT NULL GROUP BY ALL

SELECT period, count(*) AS n_places, sum(salario_privado_n)::BIGINT AS private_jobs,
       sum(salario_publico_n)::BIGINT AS public_jobs, sum(previdencia_n)::BIGINT AS n_benefits,
       sum(bolsa_familia_n)::BIGINT AS n_families, sum(massa_total)::DECIMAL(18, 2) AS massa_total,
       n_places - count(nullif(salario_privado_n + salario_publico_n, 0)) AS without_jobs,
       n_places - count(nullif(previdencia_n, 0)) AS without_benefits,
       n_places - count(nullif(bolsa_familia_n, 0)) AS without_welfare,
       n_places - count(pop_adulta) AS without_population, n_places - count(tam_medio_familia) AS without_registry,
       count(*) FILTER (shares NOT BETWEEN 0.999 AND 1.001) AS bad_shares,
       max(amount_deviation_pct) AS amount_deviation_pct, coalesce(max(status), 'no_control') AS status
FROM gold_income_panel
JOIN (SELECT period, cod_ibge, sum(part) AS shares FROM place_lines GROUP BY ALL) USING (period, cod_ibge)
LEFT JOIN reconcile_control_total USING (period)
GROUP BY period

-- A first release takes the wages and the population of the year before; only the last period gets a second.
WITH editions AS (
    SELECT period, cod_ibge, previdencia_massa + bolsa_familia_massa AS transfers, release_no,
           lpad((period[:4]::INT + release_no - 2)::VARCHAR, 4, '0') AS ano
    FROM assemble_panel, (VALUES (1), (2)) AS numbers(release_no)
),
totals AS (
    SELECT period, cod_ibge, release_no, ano, pop_total,
           (transfers + coalesce(salario_privado_massa, 0) + coalesce(salario_publico_massa, 0))::DECIMAL(18, 2)
               AS total,
           first(total) OVER (PARTITION BY period, cod_ibge ORDER BY release_no) AS first_total,
           (sum(total) OVER (PARTITION BY period, release_no))::DECIMAL(18, 2) AS report_total
    FROM editions LEFT JOIN hybrid_payroll USING (ano, cod_ibge) LEFT JOIN population_by_place USING (ano, cod_ibge)
)
SELECT run_no, period, cod_ibge, release_no, if(run_no = 3, release_no, 1) AS n_releases, ano, total AS panel_total,
       (sign(total) * (round(abs(total)) - (abs(total) % 2 = 0.5)::INT))::BIGINT AS document_total,
       pop_total AS index_pop, report_total, if(run_no = 4 AND release_no = 2, NULL, first_total) AS first_total
FROM totals, (VALUES (1), (2), (3), (4)) AS runs(run_no)
WHERE release_no = if(run_no >= 3 AND period = (SELECT max(period) FROM payment_periods), 2, 1)

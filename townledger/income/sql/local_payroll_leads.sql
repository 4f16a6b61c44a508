SELECT period, regiao, count(*) AS n_places, count(*) FILTER (leads) AS n_payroll_leads,
       100 * n_payroll_leads / n_places AS pct
FROM (
    SELECT period, regiao, cod_ibge, bool_and(salario_publico_municipal_massa > counted_massa) AS leads
    FROM place_lines WHERE massa_total != 0 AND regiao IS NOT NULL AND linha != 'salario_publico' GROUP BY ALL
)
GROUP BY period, regiao

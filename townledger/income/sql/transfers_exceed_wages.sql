SELECT period, porte, count(*) AS n_places, count(*) FILTER (transfers > wages) AS n_transfers_lead,
       100 * n_transfers_lead / n_places AS pct
FROM (
    SELECT period, porte, cod_ibge, sum(counted_massa) FILTER (linha IN ('previdencia', 'bolsa_familia')) AS transfers,
           sum(counted_massa) FILTER (linha = 'salario_privado') AS wages
    FROM place_lines WHERE massa_total != 0 AND porte IS NOT NULL GROUP BY ALL
)
GROUP BY period, porte

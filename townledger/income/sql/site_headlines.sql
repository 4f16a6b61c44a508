WITH published AS (
    SELECT period, cod_ibge, porte, regiao, list(coalesce(d.massa, 0) ORDER BY line_no) AS amounts,
           coalesce(max(massa_municipal), 0) AS town_hall,
           first(struct_pack(line_no, linha) ORDER BY coalesce(d.massa, 0) DESC, line_no) AS leader
    FROM publish_place_documents d JOIN place_lines USING (period, cod_ibge, linha)
    WHERE d.massa_total != 0
    GROUP BY ALL
)
SELECT period, count(*) AS n_places, count(*) FILTER (porte = 'ate_5k') AS small_places,
       count(*) FILTER (porte = 'ate_5k' AND amounts[3] + amounts[4] > amounts[1]) AS small_transfers_lead,
       count(*) FILTER (regiao = 'N') AS north_places,
       count(*) FILTER (regiao = 'N' AND town_hall > greatest(amounts[1], amounts[3], amounts[4]))
           AS north_payroll_leads,
       first(leader.linha ORDER BY n_led DESC, leader.line_no) AS top_line, 100 * max(n_led) / count(*) AS top_line_pct
FROM (SELECT *, count(*) OVER (PARTITION BY period, leader) AS n_led FROM published)
GROUP BY period

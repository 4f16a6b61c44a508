WITH published AS (
    SELECT period,
           CASE linha WHEN 'previdencia' THEN 'benefits' WHEN 'bolsa_familia' THEN 'instalments' ELSE 'jobs' END AS feed,
           sum(l.massa)::DECIMAL(18, 2) AS panel_amount, coalesce(sum(d.massa), 0)::DECIMAL(18, 2) AS published_amount
    FROM line_indicators l JOIN publish_place_documents d USING (period, cod_ibge, linha)
    GROUP BY ALL
), adjustments AS (
    SELECT 'jobs' AS feed, ano AS period, sum(massa_salarial) FILTER (setor = 'ignorado') AS left_out,
           sum(massa_media_gap) FILTER (setor = 'publico') AS filled
    FROM payroll_by_sector GROUP BY ano
    UNION ALL
    SELECT 'instalments', period, sum(valor_comp) - sum(valor_ref), 0 FROM welfare_two_bases GROUP BY period
)
SELECT p.period, p.feed, coalesce(l.total_rows, 0) AS total_rows, coalesce(l.total_amount, 0) AS total_amount,
       coalesce(l.unallocated_rows, 0) AS unallocated_rows, coalesce(l.unallocated_amount, 0) AS unallocated_amount,
       unallocated_pct, coalesce(left_out, 0)::DECIMAL(18, 2) AS excluded_amount,
       coalesce(filled, 0)::DECIMAL(18, 2) AS filled_amount, panel_amount, published_amount,
       (coalesce(l.total_amount - l.unallocated_amount, 0) - excluded_amount + filled_amount - panel_amount)
           ::DECIMAL(18, 2) AS unexplained_amount,
       official_n, official_amount, count_deviation_pct, amount_deviation_pct
FROM published p
LEFT JOIN unallocated_ledger l ON l.feed = p.feed AND starts_with(p.period, l.period)
LEFT JOIN adjustments a ON a.feed = p.feed AND starts_with(p.period, a.period)
LEFT JOIN reconcile_control_total c ON p.feed = 'benefits' AND c.period = p.period

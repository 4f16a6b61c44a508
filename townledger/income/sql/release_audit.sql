-- A release that nothing has touched: every form holds all places, and the documents hold their rounded totals.
WITH forms AS (
    SELECT period, 'panel_csv' AS table_name, massa_total FROM gold_income_panel
    UNION ALL
    SELECT period, 'documents', massa_total FROM publish_place_documents WHERE linha = 'previdencia'
    UNION ALL
    SELECT period, 'index', NULL FROM publish_place_index
)
SELECT period, table_name, count(*) AS n_places, sum(massa_total)::DECIMAL(18, 2) AS massa_total,
       0::BIGINT AS n_differing, true AS intact
FROM forms GROUP BY period, table_name

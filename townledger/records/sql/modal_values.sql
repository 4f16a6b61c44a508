SELECT measure, period, area, first(shown ORDER BY n DESC, amount, shown) AS modal_value, max(n) AS n_rows,
       max(n) / sum(n) AS part
FROM (
    SELECT 'benefit_amount' AS measure, period, 'todos' AS area, amount, amount::VARCHAR AS shown, count(*) AS n
    FROM cleaned_benefits WHERE amount IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'public_legal_form', ano, regiao, NULL, nat_jur, count(*)
    FROM cleaned_jobs JOIN place_dimension ON cod_mun6 = cod_ibge[:6]
    WHERE kept AND setor = 'publico' AND regiao IS NOT NULL GROUP BY ALL
)
GROUP BY ALL

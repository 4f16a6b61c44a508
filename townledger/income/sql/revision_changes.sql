-- Only the two wage lines depend on the year, so only they can change.
WITH provisional AS (
    SELECT lpad((ano::INT + 1)::VARCHAR, 4, '0') AS revised_year, cod_ibge,
           unnest(['salario_privado', 'salario_publico']) AS linha,
           unnest([salario_privado_n, salario_publico_n]) AS old_n,
           unnest([salario_privado_massa, salario_publico_massa]) AS old_massa
    FROM hybrid_payroll
),
revised AS (
    SELECT period, period[:4] AS revised_year, cod_ibge, linha, n, massa FROM place_lines
    WHERE unidade = 'vinculos' AND period = (SELECT max(period) FROM payment_periods)
)
SELECT period, cod_ibge, linha, coalesce(old_n, 0) AS n_before, coalesce(old_massa, 0) AS massa_before,
       n AS n_after, massa AS massa_after, (massa - massa_before)::DECIMAL(18, 2) AS massa_change
FROM revised LEFT JOIN provisional USING (revised_year, cod_ibge, linha)
WHERE n_before <> n OR massa_before <> massa

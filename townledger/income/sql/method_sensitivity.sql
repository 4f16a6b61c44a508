WITH variants AS (
    SELECT period, l.cod_ibge, linha, line_no, massa, counted_massa, unnest(['december', 'annual', 'hybrid']) AS method,
           unnest([coalesce(december, 0), coalesce(annual, 0), coalesce(hybrid, 0)]) AS amount
    FROM place_lines l
    LEFT JOIN wage_totals w ON w.cod_ibge = l.cod_ibge AND ano = period[:4] AND setor = 'publico' AND level = 'all'
), led AS (
    SELECT period, cod_ibge, method, amount,
           if(sum(if(linha = 'salario_publico', amount, massa)) = 0, 'none',
              first(linha ORDER BY if(linha = 'salario_publico', amount, counted_massa) DESC, line_no)) AS line
    FROM variants GROUP BY ALL
)
SELECT period, a.method AS from_method, b.method AS to_method, a.line AS from_line, b.line AS to_line,
       count(*) AS n_places, sum(a.amount)::DECIMAL(18, 2) AS from_amount, sum(b.amount)::DECIMAL(18, 2) AS to_amount
FROM led a JOIN led b USING (period, cod_ibge)
WHERE a.method != b.method AND a.method != 'hybrid' AND b.method != 'december'
GROUP BY ALL

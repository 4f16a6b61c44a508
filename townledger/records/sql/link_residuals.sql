SELECT feed, period, 'source' AS side, uf, code, nome FROM both_crosswalks WHERE cod_ibge IS NULL
UNION
SELECT feed, period, 'target', coalesce(uf, ''), cod_ibge, nome
FROM (
    SELECT unnest((SELECT list(DISTINCT {feed: feed, period: period}) FROM both_crosswalks), recursive := true), *
    FROM place_dimension
)
ANTI JOIN both_crosswalks USING (feed, period, cod_ibge)

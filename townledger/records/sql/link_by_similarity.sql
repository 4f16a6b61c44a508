SELECT *, row_number() OVER (PARTITION BY period, uf, siafi, municipio ORDER BY sim DESC, cod_ibge)::INT AS choice
FROM (
    SELECT period, uf, siafi, municipio, p.cod_ibge, round(jaro_winkler_similarity(s.full_key, p.full_key), 9) AS sim
    FROM exact_welfare_links s JOIN keyed_places p USING (uf)
    WHERE s.cod_ibge IS NULL
      AND NOT EXISTS (FROM exact_welfare_links e WHERE e.period = s.period AND e.cod_ibge = p.cod_ibge)
)
WHERE sim >= 0.85

SELECT period, i.uf, siafi, municipio, k.full_key, min(cod_ibge) AS cod_ibge
FROM cleaned_instalments i
JOIN build_match_keys k ON k.nome = municipio
LEFT JOIN keyed_places p ON p.uf = i.uf AND p.full_key = k.bare_key
WHERE i.uf IS NOT NULL AND siafi IS NOT NULL
GROUP BY ALL

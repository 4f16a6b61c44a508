SELECT lookup_id,
       row_number() OVER (
           PARTITION BY lookup_id ORDER BY starts_with(folded, term) DESC, coalesce(pop_total, 0) DESC, nome, cod_ibge
       )::INT AS rank_no,
       cod_ibge, nome, uf, starts_with(folded, term) AS is_prefix
FROM (SELECT lookup_id, competencia[:4] AS ano, lower(strip_accents(trim(termo, ' '))) AS term FROM place_lookups)
JOIN (SELECT *, lower(strip_accents(nome)) AS folded FROM place_dimension) ON contains(folded, term)
LEFT JOIN population_by_place USING (ano, cod_ibge)
WHERE length(term) >= 2
QUALIFY rank_no <= 8

WITH name_blocks AS (
    SELECT period, uf, short_key, list_sort(list(DISTINCT [cod_inss, nome_inss])) AS members
    FROM split_place_labels JOIN build_match_keys ON nome = nome_inss
    GROUP BY ALL
), place_blocks AS (
    SELECT uf, short_key, list(cod_ibge ORDER BY full_key, cod_ibge) AS targets FROM keyed_places GROUP BY ALL
), paired AS (
    SELECT period, uf, len(members) AS block_size, unnest(members) AS member,
           unnest(CASE WHEN len(members) = len(targets) THEN targets END) AS target
    FROM name_blocks LEFT JOIN place_blocks USING (uf, short_key)
), linked AS (
    SELECT period, member[1] AS cod_inss, p.uf, member[2] AS nome_inss, block_size,
           coalesce(target, a.cod_ibge) AS cod_ibge,
           CASE WHEN target IS NOT NULL THEN 'ordinal' WHEN a.cod_ibge IS NOT NULL THEN 'alias' END AS origem
    FROM paired p LEFT JOIN place_aliases a ON feed = 'benefits' AND a.uf = p.uf AND a.nome = member[2]
)
SELECT *, CASE WHEN count(DISTINCT cod_ibge) OVER code = 1 THEN max(cod_ibge) OVER code END AS code_place
FROM linked
WINDOW code AS (PARTITION BY period, cod_inss)

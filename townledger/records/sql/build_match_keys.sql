-- DuckDB has no compatibility decomposition, so the ordinal signs are spelled out by hand.
SELECT nome, keys[1] AS full_key, rtrim(keys[1][:11]) AS short_key, keys[2] AS bare_key
FROM (
    SELECT nome, list_transform(
        [nome, regexp_replace(nome, '\(.*\)', '', 's')],
        lambda s: upper(trim(regexp_replace(strip_accents(translate(s, 'ºª', 'oa')), '[^A-Za-z0-9]+', ' ', 'g')))
    ) AS keys
    FROM (
        SELECT nome FROM places
        UNION SELECT nome_inss FROM split_place_labels
        UNION SELECT trim(nome_municipio, ' ') FROM instalments
    )
    WHERE nome IS NOT NULL
)

FROM (
    SELECT cod_ibge, unnest(['todos', 'regiao', 'estado']) AS escopo, unnest(['todos', regiao, uf]) AS area
    FROM place_dimension
)
WHERE area IS NOT NULL

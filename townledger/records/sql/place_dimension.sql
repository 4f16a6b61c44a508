SELECT id AS cod_ibge, nome, state.sigla AS uf, state.regiao.sigla AS regiao
FROM (
    SELECT id, nome,
           CASE WHEN microrregiao IS NULL THEN regiao_imediata.regiao_intermediaria.uf
                ELSE microrregiao.mesorregiao.uf END AS state
    FROM places
)

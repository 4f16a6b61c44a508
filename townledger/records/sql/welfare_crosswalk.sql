SELECT *, CASE WHEN count(DISTINCT cod_ibge) OVER code = 1 THEN max(cod_ibge) OVER code END AS code_place
FROM (
    SELECT period, e.uf, siafi, municipio, coalesce(e.cod_ibge, s.cod_ibge, a.cod_ibge) AS cod_ibge,
           CASE WHEN e.cod_ibge IS NOT NULL THEN 'exato' WHEN s.cod_ibge IS NOT NULL THEN 'aproximado'
                WHEN a.cod_ibge IS NOT NULL THEN 'alias' END AS origem,
           CASE WHEN origem = 'aproximado' THEN s.sim WHEN origem IS NOT NULL THEN 1 END AS sim
    FROM exact_welfare_links e
    LEFT JOIN (FROM link_by_similarity WHERE choice = 1) s USING (period, uf, siafi, municipio)
    LEFT JOIN place_aliases a ON feed = 'instalments' AND a.uf = e.uf AND a.nome = municipio
)
WINDOW code AS (PARTITION BY period, uf, siafi)

SELECT 'benefits' AS feed, period, uf, cod_inss AS code, [cod_inss] AS code_key, nome_inss AS nome, cod_ibge, origem
FROM benefit_crosswalk
UNION ALL
SELECT 'instalments', period, uf, siafi, [uf, siafi], municipio, cod_ibge, origem FROM welfare_crosswalk

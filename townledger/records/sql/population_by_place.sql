SELECT ano, cod_mun AS cod_ibge, sum(pop)::BIGINT AS pop_total,
       sum(CASE WHEN idade >= 18 THEN pop END)::BIGINT AS pop_adulta
FROM population
WHERE cod_mun IN (SELECT id FROM places)
GROUP BY ALL

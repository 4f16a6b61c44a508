SELECT ano, cod_ibge, setor, coalesce(esfera, 'all') AS level, sum(vinculos)::BIGINT AS n,
       sum(massa_salarial)::DECIMAL(18, 2) AS december, sum(massa_media_anual)::DECIMAL(18, 2) AS annual,
       (december + coalesce(sum(massa_media_gap), 0))::DECIMAL(18, 2) AS hybrid,
       sum(base_media_vinculos)::BIGINT AS base_n, sum(base_media_massa)::DECIMAL(18, 2) AS base_massa
FROM payroll_by_sector
GROUP BY ano, cod_ibge, setor, ROLLUP (esfera)

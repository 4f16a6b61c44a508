SELECT ano, id AS cod_ibge, setor, esfera, count(*) AS vinculos,
       coalesce(sum(remun_dez), 0)::DECIMAL(18, 2) AS massa_salarial,
       count(CASE WHEN in_band THEN 1 END) AS base_media_vinculos,
       sum(CASE WHEN in_band THEN remun_dez END)::DECIMAL(18, 2) AS base_media_massa,
       coalesce(sum(remun_med), 0)::DECIMAL(18, 2) AS massa_media_anual,
       count(*) - count(remun_dez) AS vinculos_sem_dezembro,
       sum(CASE WHEN coalesce(remun_dez, 0) = 0 THEN remun_med END)::DECIMAL(18, 2) AS massa_media_gap
FROM cleaned_jobs JOIN places ON cod_mun6 = id[:6]
WHERE kept AND nat_jur IS NOT NULL
GROUP BY ALL

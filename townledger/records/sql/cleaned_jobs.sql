SELECT *, active AND NOT abandoned AS kept,
       CASE WHEN nat_jur IN ('9999', '0000') THEN 'ignorado' WHEN nat_jur LIKE '1%' THEN 'publico'
            WHEN nat_jur IS NOT NULL THEN 'privado' END AS setor,
       CASE WHEN setor != 'publico' THEN ''
            WHEN nat_jur IN ('1015', '1040', '1074', '1104', '1139', '1163', '1198', '1252', '1287', '1317', '1341')
                THEN 'federal'
            WHEN nat_jur IN ('1023', '1058', '1082', '1112', '1147', '1171', '1236', '1260', '1295', '1325')
                THEN 'estadual'
            WHEN nat_jur IN ('1031', '1066', '1120', '1155', '1180', '1244', '1279', '1309', '1333') THEN 'municipal'
            ELSE 'outros' END AS esfera,
       coalesce(remun_dez BETWEEN 0.7 * minimum_wage AND 30 * minimum_wage, false) AS in_band
FROM (
    SELECT ano, lpad(trim(municipio, ' '), 6, '0') AS cod_mun6, lpad(trim(nat_jur, ' '), 4, '0') AS nat_jur,
           coalesce(trim(ativo, ' ') IN ('1', 'SIM', 'Sim'), false) AS active,
           coalesce(trim(abandonado, ' ') = '1', false) AS abandoned,
           try_cast(regexp_extract(remun_dez, '^ *(-?\d{1,12}(\.\d\d?)?) *$', 1) AS DECIMAL(18, 2)) AS remun_dez,
           try_cast(regexp_extract(remun_med, '^ *(-?\d{1,12}(\.\d\d?)?) *$', 1) AS DECIMAL(18, 2)) AS remun_med,
           CASE ano WHEN '2022' THEN 1212 WHEN '2023' THEN 1320 WHEN '2024' THEN 1412 WHEN '2025' THEN 1518 END
               AS minimum_wage
    FROM job_records
)

WITH stored AS (
    SELECT 'dim_municipio' AS table_name, [1, 2] AS runs, count(*) AS n_rows, count(DISTINCT cod_ibge) AS n_places
    FROM place_dimension
    UNION ALL SELECT 'populacao', [1, 2], count(*), count(DISTINCT cod_ibge) FROM population_by_place WHERE ano = '2025'
    UNION ALL SELECT 'depara_inss', [1], count(*), count(DISTINCT cod_ibge)
        FROM benefit_crosswalk WHERE period = '202512'
    UNION ALL SELECT 'inss', [1], count(*), count(DISTINCT cod_ibge) FROM benefits_by_type WHERE period = '202512'
    UNION ALL SELECT 'inss_nao_alocado', [1], count(*), 0
        FROM unallocated_ledger WHERE period = '202512' AND feed = 'benefits'
    UNION ALL SELECT 'cadunico', [1], count(*), count(DISTINCT cod_ibge) FROM household_profile WHERE period = '202512'
    UNION ALL SELECT 'bolsa_familia', [2], count(*), count(DISTINCT cod_ibge)
        FROM welfare_two_bases WHERE period = '202512'
    UNION ALL SELECT 'rais', [2], count(*), count(DISTINCT cod_ibge) FROM payroll_by_sector WHERE ano = '2025'
)
SELECT run_no, table_name, n_rows, n_places, run_no IN runs AS written
FROM (SELECT *, unnest([1, 2]) AS run_no FROM stored)
WHERE run_no >= runs[1]

-- Each value is a fraction of two integers, rounded half to even in integer arithmetic.
WITH rounded AS (
    SELECT *, list_transform(
        [
            [massa_total * 100, 100], [massa_total * 100, pop_total * 100], [massa * 100, 100],
            [base_massa * 100, base_n * 100], [(massa * 100)::HUGEINT * 10000, massa_total * 100],
            [n * 1000, pop_adulta], [salario_publico_municipal_massa * 100, 100],
            [(media_pessoas_pbf * 1e10)::HUGEINT, 100000000], [bolsa_familia_pessoas * 1000, pop_adulta]
        ]::HUGEINT[][],
        lambda f: CASE WHEN f[2] > 0 THEN sign(f[1]) * (
            (2 * abs(f[1]) + f[2]) // (2 * f[2]) - ((2 * abs(f[1]) + f[2]) % (4 * f[2]) = 2 * f[2])::INT
        ) END
    )::BIGINT[] AS r,
    n > 0 AND linha = 'salario_publico' AS has_levels,
    n > 0 AND linha = 'bolsa_familia' AND bolsa_familia_pessoas != 0 AS has_people
    FROM place_lines
)
SELECT period, cod_ibge, linha, period[:4] || '-' || period[5:] AS ref, r[1] AS massa_total,
       coalesce(r[2], 0) AS massa_per_capita, n = 0 AS suppressed, nullif(n, 0) AS n,
       if(n > 0, unidade, NULL) AS unidade, if(n > 0, r[3], NULL) AS massa, if(n > 0, coalesce(r[4], 0), NULL) AS medio,
       if(n > 0, coalesce(r[5], 0) / 10000, NULL) AS part, if(n > 0, coalesce(r[6], 0) / 10, NULL) AS por100,
       if(has_levels, salario_publico_municipal_n, NULL) AS municipal,
       if(has_levels, salario_publico_estadual_n, NULL) AS estadual,
       if(has_levels, salario_publico_federal_n, NULL) AS federal, if(has_levels, r[7], NULL) AS massa_municipal,
       if(has_people, bolsa_familia_pessoas, NULL) AS pessoas,
       if(has_people AND media_pessoas_pbf != 0, r[8] / 100, NULL) AS pessoas_por_familia,
       if(has_people, r[9] / 10, NULL) AS pessoas_por100
FROM rounded

SELECT feed, period, count(*) AS n_names, count(cod_ibge) AS n_linked, 100 * n_linked / n_names AS linked_pct,
       count(*) FILTER (origem IN ('ordinal', 'exato')) AS n_direct,
       count(*) FILTER (origem = 'aproximado') AS n_fuzzy, count(*) FILTER (origem = 'alias') AS n_alias,
       count(DISTINCT code_key) FILTER (n_places > 1) AS conflicting_codes,
       count(DISTINCT cod_ibge) FILTER (n_codes > 1) AS shared_places
FROM (
    SELECT *, count(DISTINCT cod_ibge) OVER (PARTITION BY feed, period, code_key) AS n_places,
           count(DISTINCT code_key) OVER (PARTITION BY feed, period, cod_ibge) AS n_codes
    FROM both_crosswalks
)
GROUP BY feed, period

WITH RECURSIVE pairs AS (
    SELECT *, row_number() OVER (PARTITION BY period, uf ORDER BY sim DESC, siafi, cod_ibge) AS turn
    FROM (SELECT period, uf, siafi, cod_ibge, max(sim) AS sim FROM link_by_similarity GROUP BY ALL)
), walk AS (
    SELECT period, uf, turn, true AS accepted, [siafi] AS codes, [cod_ibge] AS taken FROM pairs WHERE turn = 1
    UNION ALL
    SELECT p.period, p.uf, p.turn, NOT (list_contains(codes, siafi) OR list_contains(taken, cod_ibge)) AS is_free,
           if(is_free, list_append(codes, siafi), codes), if(is_free, list_append(taken, cod_ibge), taken)
    FROM walk w JOIN pairs p ON p.period = w.period AND p.uf = w.uf AND p.turn = w.turn + 1
)
SELECT *, cod_ibge IS DISTINCT FROM best_cod_ibge AS displaced
FROM (
    SELECT period, uf, siafi, arg_min(cod_ibge, turn) AS best_cod_ibge,
           max(cod_ibge) FILTER (accepted) AS cod_ibge, max(sim) FILTER (accepted) AS sim
    FROM pairs JOIN walk USING (period, uf, turn) GROUP BY ALL
)

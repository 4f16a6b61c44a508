WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.cod_ibge AS here, b.cod_ibge AS there
    FROM decoded_arc_uses a JOIN decoded_arc_uses b USING (mesh_id, arc_no)
), reach AS (
    SELECT period, linha, cod_ibge AS origin, cod_ibge, massa FROM dominant_line
    UNION
    SELECT d.period, d.linha, origin, d.cod_ibge, d.massa
    FROM reach r
    JOIN neighbours ON here = r.cod_ibge
    JOIN dominant_line d ON d.cod_ibge = there AND d.period = r.period AND d.linha = r.linha
)
SELECT period, origin AS cod_ibge, linha, min(reach.cod_ibge) AS belt_id, count(*) AS belt_places,
       sum(massa)::DECIMAL(18, 2) AS belt_massa
FROM reach GROUP BY period, origin, linha

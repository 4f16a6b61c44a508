SELECT lookup_id, count(part) AS n_peers, median(part) AS median_part, target_part,
       100 * avg((part < target_part)::INT) AS percentile
FROM (
    SELECT lookup_id, if(n > 0, counted_part, NULL) AS target_part
    FROM place_lookups JOIN place_lines USING (cod_ibge, linha) WHERE period = competencia
)
LEFT JOIN lookup_peers USING (lookup_id)
GROUP BY lookup_id, target_part

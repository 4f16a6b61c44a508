WITH polygons AS (
    SELECT mesh_id, cod_ibge, generate_subscripts(parts, 1) - 1 AS polygon_no, unnest(parts) AS rings
    FROM (
        SELECT *, try(CASE shape_type WHEN 'Polygon' THEN [arcs::JSON::BIGINT[][]]
                                      WHEN 'MultiPolygon' THEN arcs::JSON::BIGINT[][][] END) AS parts
        FROM boundary_shapes
    )
), rings AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) AS indexes FROM polygons
), uses AS (
    SELECT * EXCLUDE (indexes), generate_subscripts(indexes, 1) AS turn, unnest(indexes) AS i FROM rings
)
SELECT u.*, arc_no
FROM uses u LEFT JOIN boundary_arcs a ON a.mesh_id = u.mesh_id AND arc_no = if(i < 0, -i - 1, i)
QUALIFY bool_and(arc_no IS NOT NULL) OVER (PARTITION BY u.mesh_id, cod_ibge)

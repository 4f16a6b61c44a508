WITH points AS (
    SELECT mesh_id, arc_no, point_no, n_points, sum(delta[1]) OVER so_far * scale_x + translate_x AS lon,
           sum(delta[2]) OVER so_far * scale_y + translate_y AS lat
    FROM (
        SELECT * EXCLUDE (deltas), len(deltas) AS n_points, generate_subscripts(deltas, 1) AS point_no,
               unnest(deltas) AS delta
        FROM boundary_arcs
    )
    WINDOW so_far AS (PARTITION BY mesh_id, arc_no ORDER BY point_no)
)
SELECT mesh_id, cod_ibge, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
       row_number() OVER (
           PARTITION BY mesh_id, cod_ibge, polygon_no, ring_no ORDER BY turn, if(i < 0, -point_no, point_no)
       )::INT - 1 AS seq,
       lon, lat
FROM decoded_arc_uses JOIN points USING (mesh_id, arc_no)
WHERE turn = 1 OR point_no != if(i < 0, n_points, 1)

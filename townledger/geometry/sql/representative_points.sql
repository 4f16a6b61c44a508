SELECT mesh_id, cod_ibge, polygon_no, ring_no, count(*) AS n_vertices, avg(x) AS x, avg(y) AS y
FROM projected_vertices
GROUP BY mesh_id, cod_ibge, polygon_no, ring_no
QUALIFY row_number() OVER (PARTITION BY mesh_id, cod_ibge ORDER BY n_vertices DESC, polygon_no, ring_no) = 1

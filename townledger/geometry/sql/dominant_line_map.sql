SELECT period, mesh_id, cod_ibge, linha, count(DISTINCT [polygon_no, ring_no]) AS n_rings, count(*) AS n_vertices,
       min(x * frame_scale + offset_x) AS min_px, min(y * frame_scale + offset_y) AS min_py,
       max(x * frame_scale + offset_x) AS max_px, max(y * frame_scale + offset_y) AS max_py
FROM projected_vertices JOIN dominant_line USING (cod_ibge) JOIN projected_extents USING (period, mesh_id)
WHERE area = 'todos'
GROUP BY ALL

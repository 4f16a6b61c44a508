SELECT d.period, v.mesh_id, cod_ibge, uf, linha,
       min(v.x * s.frame_scale + s.offset_x) AS min_px, min(v.y * s.frame_scale + s.offset_y) AS min_py,
       max(v.x * s.frame_scale + s.offset_x) AS max_px, max(v.y * s.frame_scale + s.offset_y) AS max_py,
       max(m.x * s.frame_scale + s.offset_x) AS marker_px, max(m.y * s.frame_scale + s.offset_y) AS marker_py,
       max(m.x * c.frame_scale + c.offset_x) AS national_px, max(m.y * c.frame_scale + c.offset_y) AS national_py,
       100 * count(*) OVER (PARTITION BY d.period, v.mesh_id, uf, linha)
           / count(*) OVER (PARTITION BY d.period, v.mesh_id, uf) AS line_pct
FROM projected_vertices v
JOIN representative_points m USING (mesh_id, cod_ibge)
JOIN dominant_line d USING (cod_ibge)
JOIN place_dimension USING (cod_ibge)
JOIN projected_extents s ON s.period = d.period AND s.mesh_id = v.mesh_id AND s.area = uf
JOIN projected_extents c ON c.period = d.period AND c.mesh_id = v.mesh_id AND c.area = 'todos'
GROUP BY d.period, v.mesh_id, cod_ibge, uf, linha

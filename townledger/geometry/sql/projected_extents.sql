SELECT *,
       CASE WHEN max_x > min_x AND max_y > min_y
            THEN least(if(area = 'todos', 892, 692) / (max_x - min_x), if(area = 'todos', 492, 552) / (max_y - min_y))
       END AS frame_scale,
       if(area = 'todos', 450, 350) - frame_scale * (min_x + max_x) / 2 AS offset_x,
       if(area = 'todos', 250, 280) - frame_scale * (min_y + max_y) / 2 AS offset_y
FROM (
    SELECT period, mesh_id, area, count(DISTINCT cod_ibge) AS n_places,
           min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
    FROM projected_vertices JOIN dominant_line USING (cod_ibge) JOIN place_areas USING (cod_ibge)
    WHERE escopo != 'regiao'
    GROUP BY ALL
)

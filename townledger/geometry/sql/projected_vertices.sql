SELECT *, radians(lon) AS x, -ln(tan(pi() / 4 + radians(lat) / 2)) AS y FROM boundary_vertices

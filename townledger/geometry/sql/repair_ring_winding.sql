-- Sums the area between each edge and the equator, which holds for rings that enclose no pole.
WITH edges AS (
    SELECT *, tan(radians(lat) / 2) AS here,
           tan(radians(coalesce(lead(lat) OVER ring, first_value(lat) OVER ring)) / 2) AS there,
           tan(radians(coalesce(lead(lon) OVER ring, first_value(lon) OVER ring) - lon) / 2) AS across
    FROM boundary_vertices
    WINDOW ring AS (PARTITION BY mesh_id, cod_ibge, polygon_no, ring_no ORDER BY seq)
), polygons AS (
    SELECT mesh_id, cod_ibge, polygon_no, count(DISTINCT ring_no) FILTER (ring_no = 0) AS outer_rings,
           sum(strip) AS as_is, sum(if(ring_no = 0, -strip, strip)) AS rewound
    FROM (SELECT *, 2 * atan2(across * (here + there), 1 + here * there) AS strip FROM edges)
    GROUP BY ALL
)
SELECT mesh_id, cod_ibge, sum(if(as_is < -1e-15, as_is + 4 * pi(), as_is)) AS area_before,
       area_before >= 0.01 AS repaired, if(repaired, sum(outer_rings), 0)::BIGINT AS rings_reversed,
       if(repaired, sum(if(rewound < -1e-15, rewound + 4 * pi(), rewound)), area_before) AS area_after
FROM polygons GROUP BY mesh_id, cod_ibge

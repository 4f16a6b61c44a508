SELECT period, cod_ibge, linha, counted_part AS part,
       row_number() OVER (PARTITION BY period, cod_ibge ORDER BY counted_part DESC, circle_no)::INT AS rank_no
FROM place_lines

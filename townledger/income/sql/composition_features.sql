SELECT period, cod_ibge, top.linha, least(1, greatest(0, (top.counted_part - 0.25) / 0.75)) AS strength,
       if(behind.counted_part + ahead.counted_part > 0,
          ahead.counted_part / (behind.counted_part + ahead.counted_part), 0.5) AS lean,
       [45, 135, 225, 315][top.circle_no] - 45 + 90 * lean AS angle
FROM place_lines top
SEMI JOIN (FROM rank_lines_in_place WHERE rank_no = 1) USING (period, cod_ibge, linha)
JOIN place_lines behind USING (period, cod_ibge)
JOIN place_lines ahead USING (period, cod_ibge)
WHERE top.massa_total > 0 AND ahead.circle_no = top.circle_no % 4 + 1 AND top.circle_no = behind.circle_no % 4 + 1

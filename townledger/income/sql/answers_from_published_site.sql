WITH published AS (
    SELECT d.period, cod_ibge, linha, suppressed, massa_total, massa, part, nome, uf, regiao, porte,
           first(linha) OVER (
               PARTITION BY d.period, cod_ibge
               ORDER BY coalesce(part, 0) DESC,
                        list_position(['previdencia', 'salario_privado', 'salario_publico', 'bolsa_familia'], linha)
           ) AS top_line
    FROM publish_place_documents d JOIN publish_place_index i ON i.period = d.period AND id = cod_ibge
), asked AS (
    SELECT lookup_id, escopo, q.porte AS band, foco, if(expandido, 50, 10) AS cut, t.*
    FROM place_lookups q JOIN published t ON t.period = competencia AND t.cod_ibge = q.cod_ibge AND t.linha = q.linha
), in_scope AS (
    SELECT lookup_id, cut, p.cod_ibge, p.part, p.cod_ibge = t.cod_ibge AS is_target, p.part < t.part AS is_below,
           p.top_line = t.top_line AS is_alike,
           NOT p.suppressed AND coalesce(foco IS NULL OR foco IN (p.uf, p.regiao, p.top_line), false) AS is_kept,
           row_number() OVER (PARTITION BY lookup_id, is_kept ORDER BY p.part DESC, p.nome, p.cod_ibge)::INT AS turn
    FROM asked t JOIN published p USING (period, linha)
    WHERE (band IS NULL OR band = p.porte)
      AND CASE escopo WHEN 'estado' THEN p.uf = t.uf WHEN 'regiao' THEN p.regiao = t.regiao ELSE true END
), answers AS (
    SELECT lookup_id, count(s.part) AS n_peers, median(s.part) AS median_part, 100 * avg(is_below::INT) AS percentile,
           coalesce(list(s.cod_ibge ORDER BY turn) FILTER (is_kept AND (turn <= s.cut OR is_target)), []) AS ranking,
           max(turn) FILTER (is_kept AND is_target) AS rank_no, count(*) FILTER (is_alike) AS n_same_line
    FROM asked LEFT JOIN in_scope s USING (lookup_id)
    GROUP BY lookup_id
)
SELECT lookup_id, top_line IS NOT NULL AS found, nome, massa_total, massa, part, n_peers, median_part, percentile,
       ranking, rank_no, top_line, n_same_line
FROM place_lookups LEFT JOIN asked USING (lookup_id) LEFT JOIN answers USING (lookup_id)

SELECT lookup_id, foco, expandido, q.cod_ibge AS target, p.* REPLACE (coalesce(p.part, 0) AS part)
FROM place_lookups q
JOIN place_dimension chosen USING (cod_ibge)
JOIN line_indicators p ON p.period = competencia AND p.linha = q.linha
WHERE n > 0 AND (q.porte IS NULL OR q.porte = p.porte)
  AND CASE escopo WHEN 'estado' THEN p.uf = chosen.uf WHEN 'regiao' THEN p.regiao = chosen.regiao ELSE true END

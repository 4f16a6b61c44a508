WITH residuals AS (FROM link_residuals JOIN build_match_keys USING (nome) WHERE feed = 'benefits')
SELECT period, uf, s.code AS cod_inss, s.nome AS nome_inss,
       row_number() OVER (
           PARTITION BY period, uf, s.code, s.nome ORDER BY levenshtein(s.short_key, t.short_key), t.code
       )::INT AS choice,
       t.code AS cod_ibge, t.nome, levenshtein(s.short_key, t.short_key)::INT AS distance
FROM residuals s JOIN residuals t USING (period, uf)
WHERE s.side = 'source' AND t.side = 'target'
QUALIFY choice <= 3

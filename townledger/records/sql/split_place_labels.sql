SELECT period, label, regexp_matches(label, '^\d{5}-[A-Z][a-z]-') AS well_formed,
       CASE WHEN well_formed THEN label[:5] END AS cod_inss,
       CASE WHEN well_formed THEN upper(label[7:8]) END AS uf,
       CASE WHEN well_formed THEN trim(label[10:], ' ') END AS nome_inss, n_benefits
FROM (
    SELECT competencia AS period, coalesce(trim(mun_resid, ' '), '') AS label, count(*) AS n_benefits
    FROM benefits GROUP BY ALL
)

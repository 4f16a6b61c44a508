SELECT ano, count(*) AS n_records, count(*) FILTER (active) AS n_active,
       count(*) FILTER (active AND abandoned) AS n_abandoned, 100 * n_abandoned / nullif(n_active, 0) AS abandoned_pct,
       n_active - n_abandoned AS n_kept, count(*) FILTER (kept AND coalesce(remun_dez, 0) = 0) AS n_no_december,
       100 * n_no_december / nullif(n_kept, 0) AS no_december_pct, count(*) FILTER (kept AND in_band) AS n_in_band,
       100 * n_in_band / nullif(n_kept, 0) AS in_band_pct,
       count(*) FILTER (kept AND coalesce(nat_jur, '0000') IN ('0000', '9999')) AS n_unclassified
FROM cleaned_jobs GROUP BY ano

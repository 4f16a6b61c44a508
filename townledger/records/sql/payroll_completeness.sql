SELECT ano, setor, esfera, count(*) AS n_jobs, n_jobs - count(remun_dez) AS n_null,
       count(*) FILTER (remun_dez = 0) AS n_zero,
       count(*) FILTER (coalesce(remun_dez, 0) = 0 AND remun_med > 0) AS n_recoverable,
       100 * n_null / n_jobs AS null_pct, 100 * (n_null + n_zero) / n_jobs AS missing_pct
FROM cleaned_jobs WHERE kept AND nat_jur IS NOT NULL GROUP BY ano, setor, esfera

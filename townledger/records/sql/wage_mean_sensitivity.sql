SELECT ano, uf, setor, basis, count(*) FILTER (counts) AS n_jobs,
       coalesce(sum(remun_dez) FILTER (counts), 0)::DECIMAL(18, 2) AS amount,
       amount::DOUBLE / nullif(n_jobs, 0) AS mean_pay
FROM (
    SELECT ano, uf, setor, remun_dez, unnest(['active', 'kept', 'paid', 'band']) AS basis,
           unnest([true, kept, kept AND remun_dez > 0, kept AND in_band]) AS counts
    FROM cleaned_jobs JOIN place_dimension ON cod_mun6 = cod_ibge[:6]
    WHERE active AND setor IN ('privado', 'publico') AND uf IS NOT NULL
)
GROUP BY ano, uf, setor, basis

SELECT period, rank_no, uf, siafi, municipio, cod_ibge, nome, sim, count(*) AS n_instalments,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS valor
FROM (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY sim, uf, siafi, municipio)::INT AS rank_no
    FROM welfare_crosswalk WHERE origem = 'aproximado'
)
JOIN cleaned_instalments USING (period, uf, siafi, municipio)
JOIN places ON id = cod_ibge
WHERE rank_no <= 5
GROUP BY ALL

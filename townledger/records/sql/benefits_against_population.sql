SELECT period, b.cod_ibge, pop_total, sum(qtde)::BIGINT AS n_benefits
FROM benefits_by_type b JOIN population_by_place p ON p.cod_ibge = b.cod_ibge AND ano = period[:4]
WHERE pop_total > 0
GROUP BY ALL

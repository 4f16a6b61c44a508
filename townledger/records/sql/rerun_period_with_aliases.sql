WITH codes AS (
    SELECT period, cod_inss, max(cod_ibge) AS cod_ibge
    FROM benefit_crosswalk c
    WHERE origem = 'ordinal' OR period = (SELECT max(competencia) FROM benefits)
    GROUP BY ALL HAVING count(DISTINCT c.cod_ibge) = 1
)
SELECT b.period, cod_ibge, count(DISTINCT especie) AS n_types, count(*) AS qtde, sum(amount)::DECIMAL(18, 2) AS valor
FROM cleaned_benefits b JOIN codes ON codes.period = b.period AND cod_inss = home[:5]
GROUP BY ALL

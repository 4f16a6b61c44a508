WITH codes AS (SELECT DISTINCT period, cod_inss, code_place FROM benefit_crosswalk)
SELECT b.*, lives.code_place AS cod_ibge, paid.code_place AS paid_at
FROM cleaned_benefits b
LEFT JOIN codes lives ON lives.period = b.period AND lives.cod_inss = home[:5]
LEFT JOIN codes paid ON paid.period = b.period AND paid.cod_inss = bank[:5]

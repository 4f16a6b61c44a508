SELECT *, unreadable_benefits = 0 AND benefit_rows > 0 AND instalment_rows > 0 AND job_rows > 0
          AND population_places > 0 AND registry_rows > 0 AS passed
FROM (
    SELECT period,
           (SELECT count(*) FROM cleaned_benefits WHERE period = p.period) AS benefit_rows,
           (SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2)
               FROM cleaned_benefits WHERE period = p.period) AS benefit_amount,
           (SELECT count(*) FROM cleaned_benefits WHERE period = p.period AND amount IS NULL) AS unreadable_benefits,
           (SELECT count(*) FROM cleaned_instalments WHERE period = p.period) AS instalment_rows,
           (SELECT count(*) FROM cleaned_instalments WHERE period = p.period AND amount IS NULL)
               AS unreadable_instalments,
           (SELECT count(*) FROM job_records WHERE ano = p.period[:4]) AS job_rows,
           (SELECT count(*) FROM population_by_place WHERE ano = p.period[:4]) AS population_places,
           (SELECT count(*) FROM household_registry WHERE competencia = p.period) AS registry_rows
    FROM payment_periods p
)

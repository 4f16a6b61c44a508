SELECT nat_jur, setor, esfera, count(*) AS n_jobs FROM cleaned_jobs WHERE kept AND nat_jur IS NOT NULL GROUP BY ALL

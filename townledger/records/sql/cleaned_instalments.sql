SELECT mes_competencia AS period, trim(mes_referencia, ' ') AS month_due, upper(trim(uf, ' ')) AS uf,
       trim(cod_siafi, ' ') AS siafi, trim(nome_municipio, ' ') AS municipio, nullif(trim(nis, ' '), '') AS nis, amount,
       coalesce(regexp_full_match(month_due, '\d{4}(0[1-9]|1[012])'), false) AS is_dated
FROM instalments LEFT JOIN clean_locale_amounts ON feed = 'instalments' AND raw_text = valor

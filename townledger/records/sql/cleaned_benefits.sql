SELECT competencia AS period, trim(mun_resid, ' ') AS home, trim(mun_pagto, ' ') AS bank,
       coalesce(trim(especie_cod, ' '), '') AS especie, trim(especie_nome, ' ') AS especie_nome, amount,
       coalesce(regexp_matches(home, '^\d{5}-[A-Z][a-z]-') AND regexp_matches(bank, '^\d{5}-[A-Z][a-z]-'), false)
           AS comparable
FROM benefits LEFT JOIN clean_locale_amounts ON feed = 'benefits' AND raw_text = vl_liquido

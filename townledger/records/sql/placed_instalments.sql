FROM cleaned_instalments
LEFT JOIN (SELECT DISTINCT period, uf, siafi, code_place AS cod_ibge FROM welfare_crosswalk) USING (period, uf, siafi)

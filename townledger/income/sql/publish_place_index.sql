SELECT period, cod_ibge AS id, row_number() OVER (PARTITION BY period ORDER BY nome, cod_ibge)::INT AS seq,
       nome, uf, regiao, pop_total AS pop, pop_adulta AS pop18, porte
FROM place_lines WHERE line_no = 1

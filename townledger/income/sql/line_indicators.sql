SELECT period, cod_ibge, linha, uf, regiao, pop_total, porte, unidade, n, massa, massa_total, massa_per_capita,
       part, medio, por100
FROM place_lines

SELECT ano, cod_ibge, n AS n_jobs, n * base_massa::DOUBLE / base_n AS expected_amount, december AS december_amount,
       hybrid AS hybrid_amount, december / expected_amount AS december_ratio, hybrid / expected_amount AS hybrid_ratio
FROM wage_totals WHERE setor = 'publico' AND level = 'all'

SELECT ano, cod_ibge,
       coalesce(private.n, 0) AS salario_privado_n, coalesce(private.december, 0) AS salario_privado_massa,
       private.base_n AS salario_privado_base_n, private.base_massa AS salario_privado_base_massa,
       coalesce(public.n, 0) AS salario_publico_n, coalesce(public.hybrid, 0) AS salario_publico_massa,
       public.base_n AS salario_publico_base_n, public.base_massa AS salario_publico_base_massa,
       coalesce(town.n, 0) AS salario_publico_municipal_n, coalesce(town.hybrid, 0) AS salario_publico_municipal_massa,
       coalesce(state.n, 0) AS salario_publico_estadual_n, coalesce(federal.n, 0) AS salario_publico_federal_n
FROM (SELECT DISTINCT ano, cod_ibge FROM wage_totals)
LEFT JOIN (FROM wage_totals WHERE setor = 'privado' AND level = 'all') private USING (ano, cod_ibge)
LEFT JOIN (FROM wage_totals WHERE setor = 'publico' AND level = 'all') public USING (ano, cod_ibge)
LEFT JOIN (FROM wage_totals WHERE level = 'municipal') town USING (ano, cod_ibge)
LEFT JOIN (FROM wage_totals WHERE level = 'estadual') state USING (ano, cod_ibge)
LEFT JOIN (FROM wage_totals WHERE level = 'federal') federal USING (ano, cod_ibge)

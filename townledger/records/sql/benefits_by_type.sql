SELECT period, cod_ibge, especie, min(especie_nome) AS especie_nome, count(*) AS qtde,
       sum(amount)::DECIMAL(18, 2) AS valor
FROM placed_benefits WHERE cod_ibge IS NOT NULL GROUP BY ALL

SELECT period, cod_ibge, familias_ref, pessoas_pbf AS published_people,
       familias_ref * tam_medio_familia AS estimated_people,
       estimated_people / nullif(pessoas_pbf, 0) AS estimate_ratio,
       tam_medio_familia / nullif(media_pessoas_pbf, 0) AS size_ratio
FROM welfare_two_bases JOIN household_profile USING (period, cod_ibge)

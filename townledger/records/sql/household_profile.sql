SELECT period, cod_ibge, familias, pessoas, pessoas / nullif(familias, 0) AS tam_medio_familia,
       pessoas_pbf, media_pessoas_pbf
FROM (
    SELECT competencia AS period, id AS cod_ibge,
           try_cast(regexp_extract(cadun_qtd_familias_cadastradas_i, '^ *(\d{1,12}) *$', 1) AS BIGINT) AS familias,
           try_cast(regexp_extract(cadun_qtd_pessoas_cadastradas_i, '^ *(\d{1,12}) *$', 1) AS BIGINT) AS pessoas,
           try_cast(regexp_extract(cadunico_tot_pes_pbf_i, '^ *(\d{1,12}) *$', 1) AS BIGINT) AS pessoas_pbf,
           try_cast(regexp_extract(pbf_media_pessoas_benef_f, '^ *(\d+(\.\d+)?) *$', 1) AS DOUBLE) AS media_pessoas_pbf
    FROM household_registry JOIN places ON codigo_ibge = id[:6]
)

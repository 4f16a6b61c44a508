"""Schemas of the raw tables. All codes are strings to preserve leading zeros."""

# Fields of the agencies' source files, in file order.
BENEFIT_FIELDS = (
    "despacho",
    "sexo",
    "clientela",
    "tipo_benef",
    "uf",
    "meio_pagto",
    "banco",
    "mun_pagto",
    "mun_resid",
    "vl_liquido",
    "ramo_ativ",
    "dt_ini_valid",
    "especie_cod",
    "especie_nome",
)
INSTALMENT_FIELDS = (
    "mes_competencia",
    "mes_referencia",
    "uf",
    "cod_siafi",
    "nome_municipio",
    "cpf",
    "nis",
    "nome",
    "valor",
)
JOB_FIELDS = ("municipio", "nat_jur", "ativo", "abandonado", "remun_dez", "remun_med")
JOB_FEATURE_FIELDS = ("ocupacao", "escolaridade", "idade", "horas")

# Maps column names in the panel tables to the household registry's source fields.
REGISTRY_FIELDS = {
    "codigo_ibge": "codigo_ibge",
    "familias": "cadun_qtd_familias_cadastradas_i",
    "pessoas": "cadun_qtd_pessoas_cadastradas_i",
    "pessoas_pbf": "cadunico_tot_pes_pbf_i",
    "media_pessoas_pbf": "pbf_media_pessoas_benef_f",
}

STATE_TYPE = "struct<sigla: string, regiao: struct<sigla: string>>"

JOB_RECORDS_SCHEMA = ", ".join(
    f"{name} string" for name in ("ano", "arquivo", *JOB_FIELDS, *JOB_FEATURE_FIELDS)
)
BENEFITS_SCHEMA = ", ".join(
    f"{name} string" for name in ("competencia", *BENEFIT_FIELDS)
)
INSTALMENTS_SCHEMA = ", ".join(f"{name} string" for name in INSTALMENT_FIELDS)
HOUSEHOLD_REGISTRY_SCHEMA = ", ".join(
    f"{name} string" for name in ("competencia", *REGISTRY_FIELDS.values())
)
POPULATION_SCHEMA = "cod_mun string, ano string, sexo string, idade int, pop int"
PLACES_SCHEMA = (
    "id string, nome string,"
    f" microrregiao struct<nome: string, mesorregiao: struct<nome: string, uf: {STATE_TYPE}>>,"
    f" regiao_imediata struct<nome: string, regiao_intermediaria: struct<nome: string, uf: {STATE_TYPE}>>"
)
PLACE_ALIASES_SCHEMA = "feed string, uf string, nome string, cod_ibge string"
CONTROL_TOTALS_SCHEMA = "sheet_id bigint, competencia string, row_no int, especie string, quantidade string, valor string"
DELIVERIES_SCHEMA = (
    "file_id bigint, feed string, competencia string, file_name string, landed_at timestamp_ntz,"
    " declared_bytes bigint, content binary"
)
BOUNDARY_ARCS_SCHEMA = (
    "mesh_id bigint, arc_no int, deltas array<array<int>>,"
    " scale_x double, scale_y double, translate_x double, translate_y double"
)
BOUNDARY_SHAPES_SCHEMA = (
    "mesh_id bigint, cod_ibge string, shape_type string, arcs string"
)
BOUNDARY_FILES_SCHEMA = "file_id bigint, content binary"
PLACE_LOOKUPS_SCHEMA = (
    "lookup_id bigint, competencia string, termo string, cod_ibge string, linha string, escopo string,"
    " porte string, foco string, expandido boolean"
)

# Schema of each table in a data directory, where it is stored as <name>.parquet.
TABLE_SCHEMAS = {
    "job_records": JOB_RECORDS_SCHEMA,
    "benefits": BENEFITS_SCHEMA,
    "instalments": INSTALMENTS_SCHEMA,
    "household_registry": HOUSEHOLD_REGISTRY_SCHEMA,
    "population": POPULATION_SCHEMA,
    "places": PLACES_SCHEMA,
    "place_aliases": PLACE_ALIASES_SCHEMA,
    "control_totals": CONTROL_TOTALS_SCHEMA,
    "landed_files": DELIVERIES_SCHEMA,
    "revised_files": DELIVERIES_SCHEMA,
    "boundary_arcs": BOUNDARY_ARCS_SCHEMA,
    "boundary_shapes": BOUNDARY_SHAPES_SCHEMA,
    "boundary_files": BOUNDARY_FILES_SCHEMA,
    "place_lookups": PLACE_LOOKUPS_SCHEMA,
}

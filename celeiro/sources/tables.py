"""Input table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# String columns of the three surveys, in schema order.
MARKET_MEASURES = (
    "area",
    "volume",
    "valor_de_mercado_mi_rs",
    "valor_de_mercado_mi_usd",
)
MARKET_COLUMNS = (
    "categoria",
    "cultura",
    "safra",
    "safra_unificada",
    "cod_ibge",
    "regiao",
    "segmento_agrupado",
    "subsegmento",
    "segmento_biologicos",
    "tipo_producao",
    "curva_abc",
    "grupo_quimico",
    "alvo_grupo",
    "alvo_principal",
    "alvo_cientifico",
    "local_compra_grupo",
    "epoca_decisao",
    "epoca_compra",
    "faixa_idade",
    "tempo_experiencia",
    "genero",
    "faixa_area_cultura",
    "formacao",
    "faixa_area_grupo",
    "sequencia",
    *MARKET_MEASURES,
)
PURCHASE_MEASURES = ("area", "valor_de_mercado_mi_rs")
PURCHASE_COLUMNS = (
    "categoria",
    "cultura",
    "safra",
    "safra_unificada",
    "cod_ibge",
    "segmento_agrupado",
    "subsegmento",
    "local_compra_grupo",
    "local_compra",
    "curva_abc",
    "tipo_producao",
    "faixa_area_grupo",
    *PURCHASE_MEASURES,
    "idlocal_compra",
)
INDICATOR_MEASURES = (
    "adocao_n",
    "adocao",
    "aplicacoes",
    "produtos_mistura",
    "custo_rs",
    "area_cultivada_1000_ha",
    "area_potencial_tratada_1000_ha",
    "valor_de_mercado_mi_rs",
    "dose_ha",
)
INDICATOR_COLUMNS = (
    "cultura",
    "cod_ibge",
    "regiao",
    "safra",
    "safra_unificada",
    "categoria",
    "segmento_agrupado",
    "subsegmento",
    "curva_abc",
    "tipo_producao",
    "local_compra_grupo",
    "faixa_area_grupo",
    *INDICATOR_MEASURES,
)


def _text(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


_UPLOAD_METADATA_DDL = "row_id bigint, upload_id bigint, uploaded_at timestamp"
_CUBE_DIMENSION_COLUMNS = [
    f"d{index}{suffix}" for index in range(1, 8) for suffix in "cn"
]

SCHEMAS = {
    "market_survey": f"{_UPLOAD_METADATA_DDL}, {_text(*MARKET_COLUMNS)}",
    "purchase_survey": f"{_UPLOAD_METADATA_DDL}, {_text(*PURCHASE_COLUMNS)}",
    "indicator_survey": f"{_UPLOAD_METADATA_DDL}, {_text(*INDICATOR_COLUMNS)}",
    "dimension_labels": "dim_name string, label_id bigint, label_text string",
    "source_files": (
        "file_id bigint, source_name string, file_name string, received_at timestamp, "
        "field_sep string, file_encoding string, reset_flag boolean, file_bytes binary"
    ),
    "municipalities": _text("cd_mun", "nm_mun", "uf", "cd_micro", "parent_cd_mun"),
    "cube_catalog": _text(
        "dataset", "table_code", "variable_list", "classification", "category_list"
    ),
    "cube_cells": (
        "dataset string, extracted_at timestamp, "
        + _text("nc", "nn", "mc", "mn", "v", *_CUBE_DIMENSION_COLUMNS)
    ),
    "api_responses": (
        "response_id bigint, dataset string, cd_mun string, ref_year int, fetched_at timestamp, "
        "http_status int, body_text string"
    ),
    "stored_livestock": (
        _text("dataset", "cd_mun", "ref_year", "type_name", "unit_name")
        + ", amount bigint"
    ),
    "sheet_rows": (
        "sheet_id bigint, line_no bigint, sheet_kind string, "
        + _text("c1", "c2", "c3", "c4", "c5", "c6")
    ),
    "glossary": "entry_no bigint, term string, english string",
    "service_replies": (
        "reply_id bigint, url string, replied_at timestamp, http_status int, body_bytes binary"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

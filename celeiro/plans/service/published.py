"""Public service endpoints, the catalog of tables to fetch, and their English glossary."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Endpoints:
    """The municipality list URL, cube URL template, livestock base URL and crop file URLs."""

    municipalities: str
    cubes: str
    livestock: str
    crop_files: Mapping[str, str]


_CROP_PORTAL_URL = "https://portaldeinformacoes.conab.gov.br/downloads/arquivos"
PUBLIC_ENDPOINTS = Endpoints(
    municipalities="https://servicodados.ibge.gov.br/api/v1/localidades/municipios",
    cubes=(
        "https://apisidra.ibge.gov.br/values/t/{table_code}/n6/{cd_mun}/v/{variable_list}"
        "/p/{period}{breakdown}/h/n"
    ),
    livestock="https://servicodados.ibge.gov.br/api/v3/agregados/",
    crop_files={
        "crop_grain": f"{_CROP_PORTAL_URL}/LevantamentoGraos.txt",
        "crop_cane": f"{_CROP_PORTAL_URL}/LevantamentoCana.txt",
    },
)

# IBGE category codes for temporary and permanent crops.
_CROP_CODES = (
    "40129,40092,45982,40329,40130,40099,40100,40101,40102,40103,40131,40136,40104,40105,"
    "40137,40468,40138,40139,40140,40141,40330,40106,40331,40142,40143,40107,40108,40109,"
    "40144,40145,40146,40147,40110,40111,40112,40148,40113,40114,40149,40150,40115,40151,"
    "40152,40116,40260,40117,40261,40118,40119,40262,40263,40264,40120,40121,40265,40266,"
    "40267,40268,40269,40123,40270,40124,40125,40271,40126,40127,40128,40272,40273,40274"
)

# IBGE cubes for crops, livestock, the farm census and forestry, as (dataset, table code,
# variables, classification, categories).
_CUBES = [
    ("ibge_pam_5457", "5457", "8331,214", "782", _CROP_CODES),
    ("ibge_pam_839", "839", "109,214", "81", "114253,114254"),
    ("ibge_ppm_3939", "3939", "105", "79", "all"),
    ("ibge_ppm_74", "74", "106,215", "80", "2682,2685,2686,2687,2683,2684"),
    ("ibge_censo_agro_6883", "6883", "9587,184", "829", "46302"),
    ("ibge_pevs_5930", "5930", "6549", "734", "39326,39327"),
    (
        "ibge_pevs_291",
        "291",
        "142",
        "194",
        "33247,33248,33250,33251,33253,33254,33256,33257",
    ),
]

# Maps the headers and labels of the IBGE livestock tables to their stored English translations.
_LIVESTOCK_TERMS = {
    "Tabela 74 - Produção de origem animal, por tipo de produto": (
        "Production of animal origin, by type of product"
    ),
    "Cód.": "Code",
    "Brasil e Município": "Municipality",
    "Ano": "Year",
    "Tipo de produto de origem animal": "Type of product of animal origin",
    "Variável": "Variable",
    "Leite": "Milk",
    "Ovos de galinha": "Chicken eggs",
    "Ovos de codorna": "Quail eggs",
    "Mel de abelha": "Bee's honey",
    "Casulos do bicho-da-seda": "Silkworm cocoons",
    "Lã": "Wool",
    "Produção de origem animal (Mil litros)": "Production of animal origin (Thousand liters)",
    "Produção de origem animal (Mil dúzias)": "Production of animal origin (Thousand dozens)",
    "Produção de origem animal (Quilogramas)": "Production of animal origin (Kilograms)",
    "Valor da produção (Mil Reais)": "Production value (Thousand Reais)",
    "Tabela 3939 - Efetivo dos rebanhos, por tipo de rebanho": "Herd numbers, by type of herd",
    "Tipo de rebanho": "Herd type",
    "Bovino": "Bovine",
    "Bubalino": "Buffalo",
    "Equino": "Equine",
    "Efetivo dos rebanhos (Cabeças)": "Number of individuals",
    "Suíno - total": "Pig (total)",
    "Suíno - matrizes de suínos": "Pig (matrix)",
    "Caprino": "Goat",
    "Ovino": "Sheep",
    "Galináceos - total": "Gallinaceous (total)",
    "Galináceos - galinhas": "Gallinaceous - chickens",
    "Codornas": "Quails",
    "Vacas ordenhadas (Cabeças)": "Milk cows (herd size)",
    "Ovinos tosquiados nos estabelecimentos agropecuários (Cabeças)": "Shorned sheeps (herd size)",
    "Número de estabelecimentos agropecuários que produziram leite de vaca (Unidades)": (
        "Number of farms with milk production"
    ),
    "Vacas ordenhadas nos estabelecimentos agropecuários (Cabeças)": "Milk cows (herd size)",
    "Quantidade produzida de leite de vaca (Mil litros)": "Milk production (Thousand liters)",
    "Bovinos": "Bovine",
    "Bubalinos": "Buffalo",
    "Equinos": "Equine",
    "Asininos": "Donkeys",
    "Muares": "Mules",
    "Caprinos": "Goat",
    "Número de cabeças (Cabeças)": "Number of individuals",
    "Ovinos": "Sheep",
    "Suínos": "Pig (total)",
    "Galinhas, galos, frangas, frangos e pintos": "Gallinaceous (total)",
    "Patos, gansos, marrecos, perdizes e faisões": "Ducks (total)",
    "Perus": "Turkeys",
    "Avestruzes": "Ostriches",
    "Coelhos": "Rabbits",
    "Unnamed: 5": "Value",
    "Valor": "Value",
}

# Maps each animal product to the variable that reports its quantity. The name includes the unit.
_PRODUCT_UNITS = {
    "Milk": "Production of animal origin (Thousand liters)",
    "Chicken eggs": "Production of animal origin (Thousand dozens)",
    "Quail eggs": "Production of animal origin (Thousand dozens)",
    "Bee's honey": "Production of animal origin (Kilograms)",
    "Silkworm cocoons": "Production of animal origin (Kilograms)",
    "Wool": "Production of animal origin (Kilograms)",
}


def build_public_catalog(spark: SparkSession) -> DataFrame:
    """Build the public cube catalog with the schema of the ``cube_catalog`` input table."""
    columns = [
        "dataset",
        "table_code",
        "variable_list",
        "classification",
        "category_list",
    ]
    return spark.createDataFrame(pd.DataFrame(_CUBES, columns=columns))


def build_public_glossary(spark: SparkSession) -> DataFrame:
    """Build the public livestock glossary with the schema of the ``glossary`` input table."""
    entries = [
        (entry_no, *pair)
        for entry_no, pair in enumerate(_LIVESTOCK_TERMS.items(), start=1)
    ]
    return spark.createDataFrame(
        pd.DataFrame(entries, columns=["entry_no", "term", "english"])
    )


def build_public_units(spark: SparkSession) -> DataFrame:
    """Build the fallback ``product`` to ``unit`` lookup for when no unit sheets are available."""
    return spark.createDataFrame(
        pd.DataFrame(_PRODUCT_UNITS.items(), columns=["product", "unit"])
    )

"""Column definitions and parsing rules for the three surveys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from celeiro.functions.names import resolve_names
from celeiro.functions.numbers import to_int, to_number
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.relational import filter_not_null, with_columns_no_pushdown
from celeiro.sources import tables

SEASON_COLUMNS = ("safra", "safra_unificada")
# The id that means "not provided", for each optional label.
DEFAULT_IDS = {"sequencia": 93}
SEED_CATEGORY = "SEMENTES"

# Header names that differ from the upper-cased column name.
HEADER_NAME_OVERRIDES = {
    "regiao": "REGIÃO",
    "segmento_agrupado": "SEGMENTO_AGRUPADO_DISTRIBUIÇÃO",
    "subsegmento": "SUBSEGMENTO_DISTRIBUIÇÃO",
    "segmento_biologicos": "SEGMENTO_BIOLÓGICOS",
    "grupo_quimico": "GRUPO_QUÍMICO",
    "alvo_cientifico": "ALVO_CIENTÍFICO",
    "epoca_decisao": "EPOCA_DECISÃO",
    "adocao_n": "ADOÇÃO_N",
    "adocao": "ADOÇÃO",
    "aplicacoes": "APLICAÇÕES",
    "area_cultivada_1000_ha": "ÁREA_CULTIVADA_1000_HA",
    "area_potencial_tratada_1000_ha": "ÁREA_POTENCIAL_TRATADA_1000_HA",
}


@dataclass(frozen=True)
class SurveySpec:
    """Schema and parsing rules for a raw survey table whose columns are all strings.

    ``codes`` maps each integer column of the fact table to its raw source column.
    ``blank_means_none`` lists the measures in which a single space is parsed as null.
    ``one_for_seeds`` lists the measures forced to 1 for seeds, which are sown once and never mixed.
    ``area_from`` names the source measures of the fact's ``area`` for seed and non-seed rows.
    """

    name: str
    columns: tuple[str, ...]
    measures: tuple[str, ...]
    codes: Mapping[str, str] = field(default_factory=lambda: {"cod_ibge": "cod_ibge"})
    blank_means_none: tuple[str, ...] = ()
    one_for_seeds: tuple[str, ...] = ()
    area_from: tuple[str, str] | None = None

    @property
    def labels(self) -> list[str]:
        """The columns that are encoded by dimension lookup."""
        non_label_columns = {*self.measures, *self.codes, *self.codes.values()}
        return [column for column in self.columns if column not in non_label_columns]

    @property
    def required_labels(self) -> list[str]:
        """The labels that must match a dimension entry for a row to be loaded as a fact."""
        return [label for label in self.labels if label not in DEFAULT_IDS]

    @property
    def fact_columns(self) -> list[str]:
        """The columns of the fact table, in order."""
        included = {*self.labels, *self.measures, *self.codes}
        return [c for c in self.columns if c in included] + (
            ["area"] if self.area_from else []
        )


MARKET = SurveySpec("market", tables.MARKET_COLUMNS, tables.MARKET_MEASURES)
PURCHASE = SurveySpec(
    "purchase",
    tables.PURCHASE_COLUMNS,
    tables.PURCHASE_MEASURES,
    codes={"cod_ibge": "cod_ibge", "local_compra": "idlocal_compra"},
)
INDICATOR = SurveySpec(
    "indicator",
    tables.INDICATOR_COLUMNS,
    tables.INDICATOR_MEASURES,
    blank_means_none=(
        "aplicacoes",
        "produtos_mistura",
        "custo_rs",
        "area_potencial_tratada_1000_ha",
        "dose_ha",
    ),
    one_for_seeds=("aplicacoes", "produtos_mistura"),
    area_from=("area_cultivada_1000_ha", "area_potencial_tratada_1000_ha"),
)

SURVEYS = {survey.name: survey for survey in (MARKET, PURCHASE, INDICATOR)}
DIMENSION_NAMES = sorted(
    {label for survey in SURVEYS.values() for label in survey.labels}
)


def get_survey(source: str) -> SurveySpec:
    """Return the survey spec for a source name, raising an error if the name is unknown."""
    return SURVEYS[resolve_names([source], SURVEYS, "survey")[0]]


def header_name(column: str) -> str:
    """Return the column's header name in delivered files."""
    return HEADER_NAME_OVERRIDES.get(column, column.upper())


def build_survey_dimensions(labels: DataFrame) -> DimensionLookup:
    """Build the lookup for the surveys' shared dimensions from the combined label table."""
    return DimensionLookup(labels, DIMENSION_NAMES, SEASON_COLUMNS)


def select_valid_rows(
    raw_df: DataFrame,
    *,
    integers: Sequence[str] = (),
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select and parse the given columns, dropping rows with nulls. ``keep`` may be null."""
    casts = {name: to_int(name) for name in integers} | {
        name: to_number(name) for name in numbers
    }
    typed_df = with_columns_no_pushdown(raw_df.select(*keep, *texts, *casts), casts)
    return filter_not_null(typed_df, [*texts, *casts])

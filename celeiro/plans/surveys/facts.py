"""Encode raw surveys into fact tables by resolving labels to dimension ids and parsing numbers.

Each raw row has one of three outcomes. If a required label has no dimension match, the row is
*unmatched*. Otherwise, if a code or measure can't be parsed, it is *malformed* and is quarantined.
Otherwise it produces one fact for each combination of its labels' ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import blank_to_null, is_simple_number, to_int, to_number
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.relational import any_of, lookup_side, with_columns_no_pushdown
from celeiro.plans.surveys.spec import (
    DEFAULT_IDS,
    SEASON_COLUMNS,
    SEED_CATEGORY,
    SurveySpec,
    get_survey,
)
from celeiro.plans.surveys.upload import raw_table
from celeiro.warehouse import (
    Table,
    Warehouse,
    PendingWrite,
    validate_load_mode,
    write_all,
)


def fact_table(warehouse: Warehouse, survey: SurveySpec) -> Table:
    """Return the survey's fact table."""
    return warehouse.table("facts", survey.name)


def malformed_table(warehouse: Warehouse, survey: SurveySpec) -> Table:
    """Return the quarantine table for raw rows with matching labels but ``malformed`` columns."""
    return warehouse.table("quarantine", f"{survey.name}_malformed")


def pending_rows_table(warehouse: Warehouse, survey: SurveySpec) -> Table:
    """Return the table of unmatched raw rows awaiting late-arriving dimension labels."""
    return warehouse.table("quarantine", f"{survey.name}_held_back")


def rejection_report_table(warehouse: Warehouse, survey: SurveySpec) -> Table:
    """Return the table of invalid values that caused an atomic load to reject entire uploads."""
    return warehouse.table("reports", f"{survey.name}_refusals")


def encode(
    raw: DataFrame,
    survey: SurveySpec,
    dimensions: DimensionLookup,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode ``raw`` into fact rows, with the ``keep`` columns preceding the fact columns."""
    prepared = raw.withColumns({**_build_text_columns(survey), "is_seed": _is_seed()})
    with_dimension_ids = dimensions.encode(prepared, survey.labels, DEFAULT_IDS)

    # Parse all measures in a single array transform. A separate parser expression per measure would
    # push the stage's generated code past the JVM's method size limit for compilation.
    codes = list(survey.codes.values())
    parsed_arrays = {
        "codes": F.array(*map(to_int, codes)),
        "numbers": F.transform(F.array(*survey.measures), to_number),
    }
    values = {name: F.get("codes", index) for index, name in enumerate(codes)}
    values |= {
        name: F.get("numbers", index) for index, name in enumerate(survey.measures)
    }
    is_malformed = any_of(
        F.isnotnull(name) & value.isNull() for name, value in values.items()
    )

    typed_columns = {target: values[source] for target, source in survey.codes.items()}
    typed_columns |= {measure: values[measure] for measure in survey.measures}
    if survey.area_from:
        seed_area, default_area = (values[measure] for measure in survey.area_from)
        typed_columns["area"] = F.when(F.col("is_seed"), seed_area).otherwise(
            default_area
        )
    valid_rows = with_columns_no_pushdown(with_dimension_ids, parsed_arrays).where(
        ~is_malformed
    )
    return valid_rows.withColumns(typed_columns).select(*keep, *survey.fact_columns)


def validate_rows(
    raw: DataFrame, survey: SurveySpec, dimensions: DimensionLookup
) -> DataFrame:
    """Add ``<label>_matches`` counts, ``is_matched``, and the sorted ``malformed`` column names."""
    text_columns = _build_text_columns(survey)

    def find_unparseable_columns(
        names: Iterable[str], parse: Callable[[Column], Column]
    ) -> Column:
        fields = F.array(
            *[
                F.struct(F.lit(n).alias("name"), text_columns[n].alias("text"))
                for n in names
            ]
        )
        return F.filter(
            fields, lambda v: v["text"].isNotNull() & parse(v["text"]).isNull()
        )["name"]

    unparseable = [
        find_unparseable_columns(survey.codes.values(), to_int),
        find_unparseable_columns(survey.measures, to_number),
    ]
    malformed = F.when(
        _may_be_malformed(survey), F.sort_array(F.concat(*unparseable))
    ).otherwise(F.array())
    with_counts = dimensions.with_match_counts(
        raw.withColumn("malformed", malformed), survey.labels
    )
    is_matched = " AND ".join(
        f"{label}_matches > 0" for label in survey.required_labels
    )
    return with_counts.withColumn("is_matched", F.expr(is_matched))


def load_facts(
    warehouse: Warehouse,
    survey: SurveySpec,
    raw: DataFrame,
    dimensions: DimensionLookup,
    mode: str = "append",
    *,
    keep: Sequence[str] = (),
    hold_back: bool = False,
    load_id: str | None = None,
) -> Table:
    """Encode ``raw`` and append to or overwrite the fact table, depending on ``mode``.

    Appending doesn't deduplicate: loading a raw row twice writes its facts twice. With
    ``hold_back``, unmatched rows are stored for ``replay_pending_rows`` instead of being dropped.
    """
    validate_load_mode(mode)
    writes = _build_fact_writes(warehouse, survey, raw, dimensions, mode, keep)
    if hold_back:
        unmatched_rows = _filter_unmatched_rows(raw, survey, dimensions)
        writes.append(
            PendingWrite(
                pending_rows_table(warehouse, survey),
                unmatched_rows,
                mode,
                add_columns=True,
            )
        )
    write_all(writes, load_id)
    return fact_table(warehouse, survey)


def load_uploaded_facts(
    warehouse: Warehouse,
    source: str,
    dimensions: DimensionLookup,
    mode: str = "append",
    load_id: str | None = None,
) -> Table:
    """Load facts from the raw upload table for ``source``, keeping ``file_id`` for lineage."""
    survey = get_survey(source)
    raw = raw_table(warehouse, source).read()
    return load_facts(
        warehouse, survey, raw, dimensions, mode, keep=["file_id"], load_id=load_id
    )


def replay_pending_rows(
    warehouse: Warehouse, survey: SurveySpec, dimensions: DimensionLookup
) -> str:
    """Load pending rows that now match, remove them from the pending table, and return the load id.

    The load id is derived from the state of the pending table, which is updated last. This makes
    the replay idempotent: rerunning an interrupted replay reuses the id and adds no duplicate facts.
    """
    pending_table = pending_rows_table(warehouse, survey)
    state_hash = hashlib.sha256(
        ",".join(sorted(pending_table.load_ids())).encode()
    ).hexdigest()
    load_id = f"replay-{state_hash[:16]}"
    pending_rows = pending_table.read()
    lineage_columns = set(fact_table(warehouse, survey).schema.names) - set(
        survey.fact_columns
    )
    keep = [column for column in pending_rows.columns if column in lineage_columns]
    writes = _build_fact_writes(
        warehouse, survey, pending_rows, dimensions, "append", keep
    )
    write_all(
        [
            *writes,
            PendingWrite(
                pending_table,
                _filter_unmatched_rows(pending_rows, survey, dimensions),
                "replace",
            ),
        ],
        load_id,
    )
    return load_id


def load_uploads_atomically(
    warehouse: Warehouse,
    survey: SurveySpec,
    raw: DataFrame,
    dimensions: DimensionLookup,
    load_id: str | None = None,
) -> DataFrame:
    """Append each upload atomically, and return the invalid values that caused rejections.

    An upload is rejected if it has a malformed season, or a malformed code or measure in a row
    whose labels all match. Facts keep their ``upload_id``.
    """
    error_conditions = {
        c: F.col("is_matched") & F.array_contains("malformed", c)
        for c in _build_text_columns(survey)
    }
    error_conditions |= {season: to_int(season).isNull() for season in SEASON_COLUMNS}
    rejections = rejection_report_table(warehouse, survey).append(
        validate_rows(
            raw.where(_may_be_malformed(survey, *SEASON_COLUMNS)), survey, dimensions
        )
        .select(
            "upload_id",
            "row_id",
            *[F.when(cond, F.col(c)).alias(c) for c, cond in error_conditions.items()],
        )
        .unpivot(["upload_id", "row_id"], list(error_conditions), "column_name", "text")
        .where(F.col("text").isNotNull()),
        load_id,
    )
    rejected_uploads = lookup_side(rejections.select("upload_id").distinct())
    accepted_rows = raw.join(rejected_uploads, "upload_id", "left_anti")
    facts = encode(accepted_rows, survey, dimensions, ["upload_id"])
    write_all(
        [PendingWrite(fact_table(warehouse, survey), facts, add_columns=True)], load_id
    )
    return rejections


def _build_fact_writes(
    warehouse: Warehouse,
    survey: SurveySpec,
    raw: DataFrame,
    dimensions: DimensionLookup,
    mode: str,
    keep: Sequence[str],
) -> list[PendingWrite]:
    quarantined = (
        validate_rows(raw.where(_may_be_malformed(survey)), survey, dimensions)
        .where("is_matched AND size(malformed) > 0")
        .select(*raw.columns, "malformed")
    )
    facts = encode(raw, survey, dimensions, keep)
    # Allow schema evolution, since lineage columns vary by load (file id, row id or none).
    return [
        PendingWrite(
            malformed_table(warehouse, survey), quarantined, mode, add_columns=True
        ),
        PendingWrite(fact_table(warehouse, survey), facts, mode, add_columns=True),
    ]


def _filter_unmatched_rows(
    raw: DataFrame, survey: SurveySpec, dimensions: DimensionLookup
) -> DataFrame:
    return (
        validate_rows(raw, survey, dimensions)
        .where("NOT is_matched")
        .select(*raw.columns)
    )


def _build_text_columns(survey: SurveySpec) -> dict[str, Column]:
    """Return the string column to parse for each code and measure, with survey overrides applied."""
    text_columns = {
        name: F.col(name) for name in (*survey.codes.values(), *survey.measures)
    }
    for name in survey.blank_means_none:
        text_columns[name] = blank_to_null(text_columns[name])
    for name in survey.one_for_seeds:
        text_columns[name] = F.when(_is_seed(), "1").otherwise(text_columns[name])
    return text_columns


def _may_be_malformed(survey: SurveySpec, *integer_columns: str) -> Column:
    """Return a cheap pre-filter that matches every malformed row, so most rows skip a full parse."""
    text_columns = _build_text_columns(survey) | {
        name: F.col(name) for name in integer_columns
    }
    return any_of(
        ~is_simple_number(text, fraction=name in survey.measures)
        for name, text in text_columns.items()
    )


def _is_seed() -> Column:
    return F.col("categoria") == SEED_CATEGORY

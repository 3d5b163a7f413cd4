"""Dimension lookups between text labels and ids in a star schema."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import to_int
from celeiro.operators.relational import (
    get_broadcast_threshold,
    splittable,
    filter_not_null,
    with_columns_no_pushdown,
)

MAX_INLINE_BYTES = 16 << 10
_BYTES_PER_ENTRY = 32


class DimensionLookup:
    """Look up the dimensions ``names`` in a table of ``dim_name``, ``label_id``, ``label_text``.

    Each input column is matched against the dimension of the same name: as integers for
    ``integer_names``, otherwise as exact strings. Nulls never match.

    The size of each dimension is estimated once and determines its lookup strategy:

    * up to ``inline_bytes`` (a few hundred labels), it is inlined as a map literal, with no join;
    * up to ``get_broadcast_threshold``, it is broadcast, so the input is still not shuffled;
    * above that, it uses a shuffle join, in which adaptive query execution splits skewed labels.
    """

    def __init__(
        self,
        labels: DataFrame,
        names: Collection[str],
        integer_names: Collection[str] = (),
        inline_bytes: int = MAX_INLINE_BYTES,
    ) -> None:
        self.labels = labels
        self._integer_names = list(integer_names)
        self._inline_bytes = inline_bytes
        self._broadcast_bytes = get_broadcast_threshold(labels.sparkSession)
        self.entries = (
            labels.where(F.col("dim_name").isin(*names))
            .withColumn("key", self.key(F.col("dim_name"), F.col("label_text")))
            .where(F.col("key").isNotNull())
        )

    def key(self, name: Column | str, label: Column) -> Column:
        """Normalize a label of dimension ``name`` to its join key, or null if it is invalid."""
        if isinstance(name, str):
            return (
                to_int(label).cast("string") if name in self._integer_names else label
            )
        is_integer = name.isin(self._integer_names)
        return F.when(is_integer, to_int(label).cast("string")).otherwise(label)

    def encode(
        self,
        df: DataFrame,
        names: Collection[str],
        defaults: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Replace the labels in the columns ``names`` with their ids.

        Rows with an unmatched label are dropped, unless the column has an id in ``defaults``. A
        label with multiple ids produces one row per id.
        """
        defaults = {
            name: id_ for name, id_ in (defaults or {}).items() if name in names
        }
        encoded_df, id_exprs, explode_cols = df, {}, []
        for name in names:
            if not self._is_inline(name):
                dim_df = self._dimension(name).toDF("_key", f"{name}_id")
                encoded_df = self._join(
                    encoded_df, name, dim_df, "left" if name in defaults else "inner"
                )
                id_exprs[name] = F.col(f"{name}_id")
            elif all(len(ids) == 1 for ids in self._inline_ids[name].values()):
                id_exprs[name] = self._look_up(name, "bigint", min)
            else:
                id_exprs[name] = self._look_up(name, "array<bigint>", list)
                explode_cols.append(name)
        encoded_df = with_columns_no_pushdown(encoded_df, id_exprs)
        encoded_df = filter_not_null(
            encoded_df, [name for name in names if name not in defaults]
        )
        for name in explode_cols:
            encoded_df = encoded_df.withColumn(name, F.explode_outer(name))
        return encoded_df.fillna(defaults).select(*df.columns)

    def decode(self, df: DataFrame, names: Iterable[str]) -> DataFrame:
        """Replace the ids in the columns ``names`` with their labels."""
        decoded_df = df
        for name in names:
            dim_df = self.entries.where(F.col("dim_name") == name).select(
                "label_id", "label_text"
            )
            decoded_df = decoded_df.join(
                self._sized(name, dim_df.toDF(name, "_label")), name, "left"
            )
            decoded_df = decoded_df.drop(name).withColumnRenamed("_label", name)
        return decoded_df.select(*df.columns)

    def with_match_counts(self, df: DataFrame, names: Iterable[str]) -> DataFrame:
        """Add ``<name>_matches``, the number of ids matching each label, without row fan-out."""
        count_exprs = {}
        for name in names:
            count_col = f"{name}_matches"
            if self._is_inline(name):
                count_exprs[count_col] = F.coalesce(
                    self._look_up(name, "bigint", len), F.lit(0)
                )
            else:
                counts_df = (
                    self._dimension(name).groupBy("key").count().toDF("_key", count_col)
                )
                df = self._join(df, name, splittable(counts_df), "left")
                count_exprs[count_col] = F.coalesce(count_col, F.lit(0))
        return with_columns_no_pushdown(df, count_exprs)

    def _dimension(self, name: str) -> DataFrame:
        return self.entries.where(F.col("dim_name") == name).select("key", "label_id")

    def _look_up(
        self, name: str, value_type: str, agg_func: Callable[[list[int]], object]
    ) -> Column:
        """Return ``agg_func`` of the ids matching column ``name``. The JSON is parsed only once."""
        mapping = {key: agg_func(ids) for key, ids in self._inline_ids[name].items()}
        map_literal = F.from_json(
            F.lit(json.dumps(mapping)), f"map<string, {value_type}>"
        )
        return F.try_element_at(map_literal, self.key(name, F.col(name)))

    def _join(self, df: DataFrame, name: str, dim_df: DataFrame, how: str) -> DataFrame:
        join_condition = self.key(name, F.col(name)) == F.col("_key")
        return df.join(self._sized(name, dim_df), join_condition, how).drop("_key")

    def _sized(self, name: str, dim_df: DataFrame) -> DataFrame:
        return (
            F.broadcast(dim_df)
            if self._bytes.get(name, 0) <= self._broadcast_bytes
            else dim_df
        )

    def _is_inline(self, name: str) -> bool:
        return self._bytes.get(name, 0) <= self._inline_bytes

    @cached_property
    def _bytes(self) -> dict[str, int]:
        size_bytes = F.sum(F.octet_length("label_text") + _BYTES_PER_ENTRY)
        return dict(self.entries.groupBy("dim_name").agg(size_bytes).collect())

    @cached_property
    def _inline_ids(self) -> dict[str, dict[str, list[int]]]:
        """The ids for each key, for the dimensions small enough to collect to the driver."""
        names = [name for name in self._bytes if self._is_inline(name)]
        inline_df = self.entries.where(F.col("dim_name").isin(names))
        ids = defaultdict(lambda: defaultdict(list))
        for name, key, label_id in sorted(
            inline_df.select("dim_name", "key", "label_id").collect()
        ):
            ids[name][key].append(label_id)
        return ids

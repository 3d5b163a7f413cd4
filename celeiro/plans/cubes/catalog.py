"""The cube catalog, which lists the variables and categories to fetch for each dataset.

An entry has a ``dataset``, a ``table_code`` and a ``variable_list``. Its cube is broken down by one
``classification`` with a ``category_list``, or by an ordered array of such pairs in the column
``classifications``. Lists are comma-separated codes, and the category list ``all`` selects
every category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classifications(catalog: DataFrame) -> Column:
    """Return an array of (``classification``, ``category_list``) structs for either schema."""
    if "classifications" in catalog.columns:
        return F.col("classifications")
    return F.array(F.struct("classification", "category_list"))


def select_entries(catalog: DataFrame, datasets: Sequence[str] | None) -> DataFrame:
    """Filter the catalog to the given datasets, or return all entries if none are given."""
    return catalog.where(F.col("dataset").isin(*datasets)) if datasets else catalog


def list_dataset_names(entries: DataFrame) -> list[str]:
    """Collect the entries' dataset names, sorted. Each name corresponds to one table."""
    return sorted(name for (name,) in entries.select("dataset").collect())


def find_unknown_datasets(
    catalog: DataFrame, datasets: Sequence[str] | None
) -> list[str]:
    """Return the names in ``datasets`` that are missing from the catalog."""
    known_datasets = (
        list_dataset_names(select_entries(catalog, datasets)) if datasets else []
    )
    return sorted(set(datasets or ()) - set(known_datasets))

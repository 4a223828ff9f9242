"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark's subexpression elimination does not cover lambda functions, so an expensive expression
    referenced inside one would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_lookup(mapping: Mapping[str, str | int], key: Column) -> Column:
    """Look up `key` in a constant mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    map_column = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_column, key)


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except `names` (case-insensitive), quoted to allow special characters."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    Uses a generator to evaluate the struct once per row, which projecting each field would not.
    """
    names = df.select(struct_column).schema[0].dataType.names
    return df.select(*columns_except(df, *names), F.inline(F.array(struct_column)))

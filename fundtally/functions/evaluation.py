"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap `column` for use in a `select` so that downstream filters cannot be pushed through it.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed
    column is reparsed for every predicate on it, including the not-null checks inferred from joins.
    """
    return explode(array(column))

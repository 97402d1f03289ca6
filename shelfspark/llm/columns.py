"""Carries rows of documents through joins, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column's name as Spark reads it, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def whole_row(docs: DataFrame) -> Column:
    """All columns as one, ``row``, so that none clashes with a column of the other side."""
    return F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row")

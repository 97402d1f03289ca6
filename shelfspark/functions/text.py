"""Column expressions for reading dump lines and formatting key values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line labels of the dump layout, with the spacing they carry in the text.
ID_LINE = r"^Id:   [0-9]+\z"
ASIN_LABEL = "ASIN: "
TITLE_LABEL = "  title: "
GROUP_LABEL = "  group: "
SALESRANK_LABEL = "  salesrank: "
SIMILAR_LABEL = "  similar: "
CATEGORIES_LABEL = "  categories: "
REVIEWS_LABEL = "  reviews: "
DISCONTINUED_LINE = "  discontinued product"
PATH_PREFIX = "   |"
REVIEW_LINE = r"^    [0-9]"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files saved with CRLF)."""
    return F.regexp_replace(line, r"\r\z", "")


def rest_after(line: Column, label: str) -> Column:
    """Rest of the line after ``label``, untrimmed; NULL when the line lacks it."""
    return F.when(line.startswith(label), line.substr(F.lit(len(label) + 1), F.length(line)))


def to_int(text: Column) -> Column:
    """Signed integer value of a text, NULL when it is not one."""
    return text.try_cast("int")


def to_date_unpadded(text: Column) -> Column:
    """Date written ``yyyy-M-d`` (unpadded); NULL unless it is a real date."""
    return F.try_to_date(text, "yyyy-M-d")


def last_bracket_id(segment: Column) -> Column:
    """Digits inside the last bracket pair of a category segment, as bigint."""
    return F.regexp_extract(segment, r"\[([^\[\]]*)\][^\[\]]*\z", 1).try_cast("bigint")


def segment_name(segment: Column) -> Column:
    """Category name: text up to the first ``[``, untrimmed; empty becomes NULL."""
    return F.nullif(F.substring_index(segment, "[", 1), F.lit(""))


def key_text(*cols: Column) -> Column:
    """Key values joined with ``|``: dates as yyyy-MM-dd, numbers in decimal."""
    return F.concat_ws("|", *[c.cast("string") for c in cols])

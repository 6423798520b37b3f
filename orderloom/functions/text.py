"""Text cleaning for exported data: missing values, zip codes and place names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    initcap,
    isnotnull,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
    when,
)

# Null markers written by spreadsheets and CSV tools; these match the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CASED_RUN_PATTERN = r"([\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+)"


def text_or_null(col_name: str) -> Column:
    """Return the string column with exact matches of ``MISSING_TOKENS`` replaced by null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"IF(`{col_name}` IN ({tokens}), NULL, `{col_name}`)")


def parse_zip(text: Column) -> Column:
    """Parse a zip code of one to nine ASCII digits as an integer; return null otherwise."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def title_case(text: Column) -> Column:
    """Capitalize each sequence of cased letters, e.g. ``d'oeste`` becomes ``D'Oeste``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before
    each sequence and removed afterwards.
    """
    spaced = regexp_replace(text, _CASED_RUN_PATTERN, " $1")
    return regexp_replace(initcap(spaced), f" {_CASED_RUN_PATTERN}", "$1")


def spelling_key(text: Column) -> Column:
    """Normalize case, accents and separators into a matching key; null if the key is empty.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply this to
    distinct values rather than to every row.
    """

    @pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    unaccented = regexp_replace(decompose(lower(text)), r"\p{M}+", "")
    return nullif(trim(regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " ")), lit(""))


def null_safe_key(text: Column | str) -> Column:
    """Build a non-null join key so that null values match only other nulls."""
    return concat_ws(":", lit("key"), text)


def most_frequent(text: str, count_col: str) -> Column:
    """Return a group's non-null ``text`` with the highest count; ties go to the smallest value."""
    candidate = when(isnotnull(text), struct(-col(count_col), text))
    return F.min(candidate)[text]

"""Compare column expressions with Python's built-in text, decimal and date handling."""

import math
import re
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderloom.functions.money import cents, finite
from orderloom.functions.text import (
    MISSING_TOKENS,
    parse_zip,
    spelling_key,
    text_or_null,
    title_case,
)
from orderloom.functions.times import days_between, parse_time, time_literal
from tests.shops import frame

large_example_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
place_names = st.lists(st.text("aZéÉçßǆǅİıяЯ中한𐐨😀9 -'’.\ń", max_size=12), min_size=60)


def evaluate_expression(spark, data_type, values, expression):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_expression_results(spark, data_type, expression, expected: dict):
    assert (
        dict(zip(expected, evaluate_expression(spark, data_type, expected, expression)))
        == expected
    )


@large_example_settings
@given(names=place_names)
@example(names=["BRELIM-AÇU", "d'ixá", "9de", "  two  spaces ", "ΟΔΟΣ ΑΒ"])
def test_title_case_starts_a_word_after_any_uncased_character(spark, names):
    assert evaluate_expression(spark, "string", names, title_case) == [
        name.title() for name in names
    ]


@large_example_settings
@given(names=place_names)
def test_spelling_key_ignores_case_accents_and_separators(spark, names):
    def normalize_name(name):
        decomposed = unicodedata.normalize("NFD", name.lower())
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return re.sub(r"[\W_]+", " ", unaccented).strip() or None

    assert evaluate_expression(spark, "string", [*names, None], spelling_key) == [
        *map(normalize_name, names),
        None,
    ]


@large_example_settings
@given(mills=st.lists(st.integers(-(10**13), 10**13), min_size=100))
@example(mills=[1005, -1005, 2675, 125, -125, 4, 5, 0, 1_234_567_890_125])
def test_cents_rounds_half_away_from_zero(spark, mills):
    expected = [int((Decimal(n) / 10).to_integral_value(ROUND_HALF_UP)) for n in mills]
    assert (
        evaluate_expression(spark, "double", [n / 1000 for n in mills], cents)
        == expected
    )


def test_non_finite_amounts_become_null(spark):
    values = [None, math.nan, math.inf, -math.inf]
    assert evaluate_expression(spark, "double", values, cents) == [None] * 4
    assert evaluate_expression(spark, "double", [*values, 0.004], finite) == [
        None
    ] * 4 + [0.004]


def test_only_exact_missing_tokens_become_null(spark):
    unchanged = {text: text for text in ("na", " NA", "none", " ")}
    expected = dict.fromkeys(MISSING_TOKENS) | unchanged
    assert_expression_results(
        spark, "string", lambda _: text_or_null("value"), expected
    )


def test_parse_zip_requires_one_to_nine_ascii_digits(spark):
    invalid = dict.fromkeys(
        ["", "1234567890", "12-3", "١٢", " 1", "1\n", "+1", "1.0", None]
    )
    assert_expression_results(
        spark, "string", parse_zip, {"01467": 1467, "999999999": 999999999} | invalid
    )


def test_parse_time_is_strict_and_timezone_naive(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-01-01T23:59:59.25": datetime(2023, 1, 1, 23, 59, 59, 250_000),
    }
    invalid = [
        "2023-02-29",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00",
        "2023",
        "today",
        None,
    ]
    assert_expression_results(
        spark, "string", parse_time, valid | dict.fromkeys(invalid)
    )


def test_parse_time_accepts_custom_format(spark):
    expected = {"12/03/2023 02:30": datetime(2023, 3, 12, 2, 30)} | dict.fromkeys(
        ["30/02/2023 10:00", "2023-03-12", "soon", "", None]
    )
    assert_expression_results(
        spark, "string", lambda text: parse_time(text, "dd/MM/yyyy HH:mm"), expected
    )


def test_days_between_ignores_dst_transitions(spark):
    elapsed_days = days_between(
        time_literal("2023-03-11"), time_literal("2023-03-12 12:00:00")
    )
    assert spark.range(1).select(elapsed_days).first()[0] == 1.5

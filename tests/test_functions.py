"""Tests for column expressions on edge cases where they differ from Spark's built-in functions."""

import hashlib
import math
from decimal import Decimal
from fractions import Fraction
from random import Random
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import MissingColumnError
from gradeworks.functions import features, numbers
from gradeworks.functions.keys import fingerprint, row_key
from gradeworks.functions.statistics import pearson
from gradeworks.functions.text import strip
from gradeworks.operators.cleaning import (
    coerce_integer,
    coerce_numeric,
    deduplicate_rows,
    filter_range,
)
from gradeworks.plans.cleaning import AGE_EDGES, AGE_LABELS
from tests.support.frames import assert_rows, make_df, collect_tuples
from tests.support.plain_landing import as_bigint, as_double

NUMERIC_STRINGS = (
    None,
    "",
    " ",
    "0",
    "7",
    "12",
    " 12 ",
    "\t12\n",
    "\x0b1\x0c",
    "\x001",
    "\xa012",
    "+12",
    "-0",
    "012",
    "12.0",
    "12.5",
    ".5",
    "5.",
    ".",
    "120E-1",
    "1e1",
    "1e",
    "12d",
    "12f",
    "12,5",
    "1 2",
    "0x10",
    "1_0",
    "NaN",
    "inf",
    "Infinity",
    "１２",
    "1e400",
    "1e-400",
    "0e99",
    "9007199254740993",
    "9007199254740993.0",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "-9223372036854775808.0",
    "1.0000000000000000000001",
    "0.99999999999999999999",
    "1e18",
    "1e19",
    "1e999999999",
    "1e-999999999",
    "1e-99999999",
    "1e-9999999999999",
    "0" * 50 + "7",
    "7." + "0" * 50,
)


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in collect_tuples(make_df(spark, rows, schema).select(expression))
    ]


def evaluate_on_values(spark, function, values, data_type):
    return evaluate(
        spark, function("x"), [(value,) for value in values], f"x {data_type}"
    )


@pytest.mark.parametrize(
    "parse, plain",
    [(numbers.parse_double, as_double), (numbers.parse_bigint, as_bigint)],
)
def test_numeric_parsing_matches_reference(spark, parse, plain):
    rng = Random(0)
    texts = [
        *NUMERIC_STRINGS,
        *("".join(rng.choices("0012.e+- ", k=rng.randint(1, 6))) for _ in range(3000)),
    ]
    assert dict(zip(texts, evaluate_on_values(spark, parse, texts, "string"))) == {
        text: plain(text) for text in texts
    }


def test_rounding_uses_binary_float_value(spark):
    values = [1.005, 0.125, -0.125, 10.075, 1e308, None]
    rounded = evaluate_on_values(
        spark, lambda value: numbers.round_half_away(value, 2), values, "double"
    )
    assert rounded == [1.0, 0.13, -0.13, 10.07, 1e308, None]


def test_exact_ratios_round_half_to_even(spark):
    rows = [
        (numerator, denominator)
        for numerator in range(-300, 2100, 3)
        for denominator in (7, 8, 200)
    ]
    quotient = numbers.round_ratio_half_even(F.col("a"), F.col("b"), 2)
    expected = [float(round(Fraction(*row), 2)) for row in rows]
    assert evaluate(spark, quotient, [*rows, (1, 0)], "a bigint, b bigint") == [
        *expected,
        None,
    ]


def test_plain_decimal_formatting(spark):
    cases = {
        15.0: "15",
        9.75: "9.75",
        -0.0: "0",
        1e-7: "0.0000001",
        12345678.5: "12345678.5",
        1e21: "1" + "0" * 21,
    }
    cases |= {math.inf: "inf", -math.inf: "-inf", math.nan: None, None: None}
    assert evaluate_on_values(spark, numbers.plain_decimal, cases, "double") == list(
        cases.values()
    )


def test_plain_decimal_uses_shortest_representation(spark):
    rng = Random(0)
    values = [
        2e23,
        1e23,
        -8.41e21,
        2.0**62,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        0.001,
        2e-3,
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(3000)]
    expected = [format(Decimal(repr(value)).normalize(), "f") for value in values]
    assert (
        evaluate_on_values(spark, numbers.plain_decimal, values, "double") == expected
    )


def test_ordered_category_sets_column_metadata(spark):
    assert spark.range(1).select(features.ordered_category("id", "load")).schema[
        "load"
    ].metadata == {"ordered": True}


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_student_key_is_independent_of_numeric_type(spark, kind):
    schema = f"school string, sex string, age {kind}, subject string, G1 {kind}, G2 {kind}, G3 {kind}"
    df = make_df(spark, [("VQ", None, 16, "Math", 9, None, 12)], schema)
    expected = hashlib.md5(b"VQ|nan|16|Math|9|nan|12|").hexdigest()
    assert_rows(df.select(row_key(df, pupils.STUDENT_KEY)), [(expected,)])


def test_fingerprint_distinguishes_values_shifted_across_columns(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
        ('a","b":"c', None),
        ("a", "c"),
    ]
    fingerprints = evaluate(
        spark, fingerprint(["a", "b"]), rows * 2, "a string, b string"
    )
    assert len(set(fingerprints)) == len(rows)


def test_strip_removes_only_unicode_whitespace(spark):
    cases = {
        " \t\xa0a b\N{IDEOGRAPHIC SPACE}\r\n": "a b",
        " ": "",
        "Ä": "Ä",
        "\N{ZWSP}a": "\N{ZWSP}a",
        None: None,
    }
    assert evaluate_on_values(spark, strip, cases, "string") == list(cases.values())


def test_features(spark):
    schema = "a bigint, b bigint, c bigint"
    grades = [(10, 11, 11), (10, None, 11), (None, None, None)]
    assert evaluate(spark, features.row_mean(["a", "b", "c"]), grades, schema) == [
        10.67,
        10.5,
        None,
    ]
    assert evaluate_on_values(
        spark, lambda grade: features.threshold_flag(grade, 10), [9, 10, None], "bigint"
    ) == [0, 1, None]
    alcohol_scores = [(2, 2, 0), (None, 3, 0), (None, None, 0)]
    assert evaluate(
        spark, features.any_threshold_flag(["a", "b"], 3), alcohol_scores, schema
    ) == [0, 1, 0]
    bands = {
        13: None,
        14: "15-16",
        16: "15-16",
        17: "17-18",
        18: "17-18",
        19: "19-22",
        22: "19-22",
        23: None,
    }
    assert evaluate_on_values(
        spark,
        lambda age: features.bucketize(age, AGE_EDGES, AGE_LABELS),
        bands,
        "bigint",
    ) == [*bands.values()]


def test_correlation_is_null_when_undefined(spark):
    rows = [("constant", 0.1, float(number)) for number in range(50)] + [
        ("single", 1.0, 2.0)
    ]
    rows += [
        ("gaps", *pair)
        for pair in [(1.0, 2.0), (2.0, 5.0), (4.0, 6.0), (None, 50.0), (70.0, None)]
    ]
    grouped = (
        make_df(spark, rows, "name string, x double, y double")
        .repartition(7)
        .groupBy("name")
    )
    assert_rows(
        grouped.agg(F.round(pearson("x", "y"), 6)),
        [("constant", None), ("single", None), ("gaps", 0.891042)],
    )


def test_coercion_with_invalid_values_and_missing_columns(spark):
    df = make_df(spark, [("12.5",), ("junk",)], "g1 string")
    assert_rows(coerce_numeric(df, ["g1", "g2"]), [(12.5,), (None,)])
    with pytest.raises(MissingColumnError, match="g2"):
        coerce_integer(df, ["g1", "g2"])
    with pytest.raises(SparkRuntimeException, match="no integer: 12.5"):
        coerce_integer(df, ["g1"]).collect()


def test_deduplicate_keeps_first_row_with_extreme_ids(spark):
    rows = [
        (2**63 - 1, 2, "a"),
        (2**63 - 1, 1, "a"),
        (-1, 1, None),
        (-(2**63), 9, None),
        (0, 1, "b"),
        (-1, 7, "b"),
    ]
    deduplicated_df = deduplicate_rows(
        make_df(spark, rows, "file bigint, line bigint, text string"), ["file", "line"]
    )
    assert_rows(
        deduplicated_df,
        [(2**63 - 1, 1, "a", 2), (-(2**63), 9, None, 2), (-1, 7, "b", 2)],
    )


def test_filter_range_respects_keep_nulls(spark):
    df = make_df(
        spark, [(-1.0,), (0.0,), (20.0,), (21.0,), (math.nan,), (None,)], "x double"
    )
    assert_rows(
        filter_range(df, ["x"], 0, 20, keep_nulls=True), [(0.0,), (20.0,), (None,)]
    )
    assert_rows(
        filter_range(df, ["x"], 0, keep_nulls=False), [(0.0,), (20.0,), (21.0,)]
    )

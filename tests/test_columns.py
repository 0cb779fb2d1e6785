"""Exact rounding, report text and word capitalisation."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions.columns import (
    blank_to,
    clean_name,
    count_text,
    growth_pct,
    mean_round,
    money_text,
    pct,
    quarter_text,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize(
    "num,den,expected",
    [
        ("1.00", "800.00", 0.13),  # 0.125 rounds away from zero
        ("-1.00", "800.00", -0.13),
        ("2.00", "3.00", 66.67),
        ("5.00", "0.00", None),  # zero divisor gives null, not an error
        (None, "1.00", None),
        ("-1234.50", "1.00", -123450.0),
    ],
)
def test_pct_rounds_half_away_from_zero(spark, num, den, expected):
    row = (None if num is None else Decimal(num), Decimal(den))
    assert one(spark, pct("a", "b"), "a decimal(38,2), b decimal(38,2)", row) == expected


def test_growth_and_mean(spark):
    schema = "cur decimal(38,2), prior decimal(38,2), n long"
    assert one(spark, growth_pct("cur", "prior"), schema, (Decimal("150"), Decimal("100"), 1)) == 50.0
    assert one(spark, growth_pct("cur", "prior"), schema, (Decimal("1"), Decimal("0"), 1)) is None
    assert one(spark, mean_round("cur", "n"), schema, (Decimal("10.00"), Decimal("0"), 4)) == Decimal("2.50")
    assert one(spark, mean_round("cur", "n"), schema, (Decimal("-0.05"), Decimal("0"), 2)) == Decimal("-0.03")
    assert one(spark, mean_round("cur", "n"), schema, (Decimal("1.00"), Decimal("0"), 0)) is None


@pytest.mark.parametrize(
    "value,digits,expected",
    [("0", 0, "$0"), ("0.49", 0, "$0"), ("2.50", 0, "$3"), ("-1234.50", 0, "$-1,235"),
     ("12.5", 2, "$12.50"), ("1234567890123.00", 0, "$1,234,567,890,123"), (None, 0, None)],
)
def test_money_text(spark, value, digits, expected):
    row = (None if value is None else Decimal(value),)
    assert one(spark, money_text("x", digits), "x decimal(38,2)", row) == expected


def test_count_text_and_quarter(spark):
    assert one(spark, count_text("x"), "x long", (1234567,)) == "1,234,567"
    assert one(spark, count_text("x", 2), "x decimal(38,2)", (Decimal("680.5"),)) == "680.50"
    d = spark.createDataFrame([("2024-05-17",)], "s string").select(quarter_text(F.to_date("s")).alias("q"))
    assert d.collect()[0]["q"] == "2024-Q2"


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("o'darrow's SKY-high 3rd_act", "O'Darrow'S Sky-High 3rd_Act"),
        ("  spider-man\t", "Spider-Man\t"),  # only spaces are trimmed
        ("   ", ""),
        (None, None),
        ("naïve CAFÉ über", "Naïve Café Über"),
        ("a/b-c", "A/B-C"),
    ],
)
def test_clean_name(spark, raw, expected):
    assert one(spark, clean_name("s"), "s string", (raw,)) == expected


def test_clean_name_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([("THE  paper comedy ",), ("the  Paper Comedy",)], "s string")
    out = df.select(clean_name("s").alias("c"), clean_name(clean_name("s")).alias("cc")).collect()
    assert out[0]["c"] == out[1]["c"] == out[0]["cc"] == "The  Paper Comedy"


def test_blank_to(spark):
    rows = spark.createDataFrame([(None,), ("",), ("   ",), (" PG ",)], "s string")
    assert [r["v"] for r in rows.select(blank_to("s", "Unrated").alias("v")).collect()] == [
        "Unrated", "Unrated", "Unrated", "PG"]

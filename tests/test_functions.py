"""The text readers and shared aggregates. The malformed values are made up for the tests."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from smeltery.functions import clock, measures, parsing, text
from smeltery.session import create_local_dataframe
from tests.support import settings

PARSER_CASES = {
    parsing.parse_date: (
        {
            "2024-01-05": date(2024, 1, 5),
            "\t2024-1-5\r\n": date(2024, 1, 5),
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date(1, 1, 1),
            "1582-10-10": date(1582, 10, 10),
        },
        [
            "2024",
            "2024-01",
            "2024/01/05",
            "2023-02-29",
            "2024-13-01",
            "0000-01-01",
            "2024-01-05T10:00",
            "12024-01-05",
        ],
    ),
    parsing.parse_time: (
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            " 0001-01-01T23:59:59\n": datetime(1, 1, 1, 23, 59, 59),
        },
        [
            "2024-03-10",
            "2024-03-10 02:30",
            "2024-03-10 24:00:00",
            "2024-03-10 23:59:60",
            "2024-03-10 02:30:00Z",
        ],
    ),
    parsing.parse_money: (
        {
            " 12.50 ": Decimal("12.5"),
            "+.5": Decimal("0.5"),
            "-5.": Decimal(-5),
            "1e3": Decimal(1000),
            "1E-2": Decimal("0.01"),
            "0.1234567895": Decimal("0.12345679"),
            "5e-10": Decimal("1e-9"),
            "4.9e-10": Decimal(0),
            "0e400": Decimal(0),
            "1e-99999999": Decimal(0),
            "0" * 60 + "7": Decimal(7),
            "9" * 29: Decimal("9" * 29),
        },
        [
            "9" * 30,
            "9" * 29 + ".9999999995",
            "1e99999999999",
            "1,000",
            "1.5d",
            "0x1p3",
            "inf",
            "NaN",
            ".",
            "1e",
            "٣",
        ],
    ),
    parsing.parse_float: (
        {
            "-" + "9" * 40: -1e40,
            "1e-12": 1e-12,
            " -INF ": -math.inf,
            "Infinity": math.inf,
        },
        ["NaN", "-1.5d", "-0x1p3", "infinit"],
    ),
    parsing.parse_score: (
        {
            "7.125": Decimal("7.13"),
            " -2.005": Decimal("-2.01"),
            "+0009999999.994": Decimal("9999999.99"),
        },
        ["9999999.995", "5.", ".5", "1e1", "85%"],
    ),
    parsing.parse_count: (
        {"+3": 3, "\t-7 ": -7, "999999999": 999_999_999},
        ["1000000000", "12.0", "1,200", "1 2"],
    ),
    parsing.parse_flag: (
        {"TRUE": True, " tRuE\n": True, "false": False},
        ["t", "yes", "1", "0", "N", "falſe"],
    ),
}


def evaluate_column_function(spark, function, values, data_type="string"):
    rows = create_local_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(1)
    return (
        rows.orderBy("position")
        .select(function(F.col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_reader_accepts_only_its_own_spelling(spark, reader, ansi):
    readable, unreadable = PARSER_CASES[reader]
    good = next(iter(readable))
    unreadable = [
        *unreadable,
        None,
        "",
        " ",
        "NULL",
        good + "\u2028",
        "\u00a0" + good,
        good + "\x0b",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        values = evaluate_column_function(spark, reader, [*readable, *unreadable])
    assert dict(zip([*readable, *unreadable], values)) == readable | dict.fromkeys(
        unreadable
    )


TYPICAL_PARSER_CASES = {
    parsing.parse_date: ("2024-01-15", date(2024, 1, 15)),
    parsing.parse_money: ("1049.23", Decimal("1049.23")),
    parsing.parse_float: ("1049.23", 1049.23),
    text.is_missing: ("2024-01-15", False),
}


@pytest.mark.parametrize(
    "reader", TYPICAL_PARSER_CASES, ids=lambda reader: reader.__name__
)
def test_usual_values_are_read_without_a_pattern(spark, reader, monkeypatch):
    def refuse(value, pattern):
        return F.raise_error(F.concat(value, F.lit(pattern))).isNotNull()

    for module in (parsing, text):
        monkeypatch.setattr(module, "spells", refuse)
    spelling, value = TYPICAL_PARSER_CASES[reader]
    assert evaluate_column_function(spark, reader, [spelling]) == [value]


@pytest.mark.parametrize(
    "reader", TYPICAL_PARSER_CASES, ids=lambda reader: reader.__name__
)
def test_nearly_usual_values_are_read_as_the_pattern_reads_them(
    spark, reader, monkeypatch
):
    values = {"2024-01-15", "0000-01-01", "1049.23", "0x1p3", "1"}
    marks = ["", *"09 \t\n\x00\x0b\x7f+-.,:/_TeEdfxXN\u0663\uff11"]
    for _ in range(2):
        values |= {
            old[:at] + mark + old[at + 1 :]
            for old in values
            for at in range(len(old) + 1)
            for mark in marks
        }
    values = sorted(values)
    read = evaluate_column_function(spark, reader, values)
    for module, shortcut in (
        (parsing, "_usual_date"),
        (parsing, "_usual_number"),
        (text, "starts_with_digit"),
    ):
        monkeypatch.setattr(module, shortcut, lambda _: F.lit(False))
    assert read == evaluate_column_function(spark, reader, values)


def test_a_very_long_near_number_is_rejected(spark):
    assert evaluate_column_function(
        spark, parsing.parse_money, ["1" * 2_000_000 + "x"]
    ) == [None]


def test_only_the_four_padding_characters_are_trimmed(spark):
    assert evaluate_column_function(
        spark, text.trimmed, [" \ta b\r\n", "\u00a0a\x0c", "  ", None]
    ) == ["a b", "\u00a0a\x0c", "", None]


def test_the_placeholder_is_matched_in_the_case_asked_for(spark):
    values = [None, "", " NULL\n", "null", "NULL!"]
    assert evaluate_column_function(spark, text.is_missing, values) == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert evaluate_column_function(
        spark, lambda value: text.is_missing(value, any_case=True), values
    ) == [True] * 4 + [False]


def test_a_quotient_is_rounded_once(spark):
    just_under_a_half = Decimal("3.014999999")
    a_half = Decimal("3.015")
    totals = [just_under_a_half, a_half, -just_under_a_half, -a_half]
    rounded = evaluate_column_function(
        spark,
        lambda total: measures.rounded_quotient(total, F.lit(3), 2),
        totals,
        parsing.MONEY,
    )
    assert rounded == [1.0, 1.01, -1.0, -1.01]


def test_ties_for_most_frequent_go_to_null_and_then_to_the_first_code_point(spark):
    counts = [
        (1, "b", 2),
        (1, None, 2),
        (2, "😀", 3),
        (2, "ｚ", 3),
        (2, None, 1),
        (2, "a", None),
    ]
    modes = (
        create_local_dataframe(spark, counts, "key int, value string, rows bigint")
        .groupBy("key")
        .agg(measures.most_frequent("value", F.col("rows"))["value"])
    )
    assert dict(modes.collect()) == {1: None, 2: "ｚ"}


def test_a_sketch_counts_empty_text_but_not_null(spark):
    rows = create_local_dataframe(
        spark, [("",), ("a",), ("a",), (None,)], "value string"
    )
    assert (
        rows.agg(
            F.hll_sketch_estimate(measures.distinct_sketch(F.col("value")))
        ).first()[0]
        == 2
    )


def test_clock_hours_ignore_the_time_zone_of_the_session(spark):
    times = [
        datetime(2024, 3, 10, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 30),
        datetime(9999, 12, 31, 23, 1),
    ]
    hours = evaluate_column_function(
        spark,
        lambda time: clock.epoch_hour_to_timestamp(clock.epoch_hour(time)),
        times,
        "timestamp_ntz",
    )
    assert hours == [time.replace(minute=0, second=0, microsecond=0) for time in times]

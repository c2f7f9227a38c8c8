"""Test column expressions against plain Python reference results."""

import datetime as dt
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from candlemill.functions import cells, dates, figures
from tests.rows import parse_timestamp


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def parse_date_strict(text):
    try:
        return dt.date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d", text, re.ASCII)[0])
    except (TypeError, ValueError):
        return None


def test_parse_day_requires_valid_iso_date_prefix(spark):
    date_strings = {
        "",
        "NaT",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2024-02-29x",
    }
    # Mutate every pair of positions in a valid date, and include prefixes of each result.
    for i, j in product(range(10), repeat=2):
        for char_i, char_j in product("019-+ T\t\x7f٣", repeat=2):
            characters = list("2024-02-19")
            characters[i], characters[j] = char_i, char_j
            date_strings.update(
                "".join(characters)[:length] for length in (4, 7, 9, 10)
            )
    assert_maps(
        spark, dates.parse_day, {text: parse_date_strict(text) for text in date_strings}
    )


@pytest.mark.parametrize("decimals", [2, 4])
def test_rounds_half_away_from_zero(spark, decimals):
    rng = random.Random(decimals)
    ties = [
        float(f"{rng.randint(-10**7, 10**7)}5e-{decimals + 1}") for _ in range(2000)
    ]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-6, 18) for _ in range(2000)
    ]
    quantum = Decimal(10) ** -decimals
    expected = {
        value: float(Decimal(repr(value)).quantize(quantum, ROUND_HALF_UP))
        for value in ties + near_ties + random_values
    }
    assert_maps(spark, lambda col: figures.rounded(col, decimals), expected, "double")


def test_rounding_never_returns_negative_zero(spark):
    assert (
        list(map(repr, evaluate(spark, figures.rounded, [-1e-9, -0.0], "double")))
        == ["0.0"] * 2
    )


def test_parse_price_accepts_only_finite_decimal_numbers(spark):
    invalid_inputs = [
        "",
        "12,5",
        "R$ 12",
        "12*",
        "nan",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "\t7",
        None,
    ]
    expected = {" 7 ": 7.0, "+7.5": 7.5, "-.5": -0.5, "7.": 7.0, "1E2": 100.0}
    assert_maps(spark, cells.parse_price, expected | dict.fromkeys(invalid_inputs))


def test_volumes_convert_to_int64_or_null(spark):
    expected = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "100.0": None,
        "1e2": None,
    }
    assert_maps(spark, cells.parse_volume, expected)
    float_cases = {12.7: 12, -12.7: -12, 2.0**63: None, math.inf: None, math.nan: None}
    assert_maps(spark, cells.truncate_volume, float_cases, "double")


def test_fractional_volume_is_truncated_exactly(spark):
    truncation_cases = {
        "100.0": 100,
        " 12.7 ": 12,
        "-12.7": -12,
        "+12.": 12,
        ".4": 0,
        "-.4": 0,
        "7": 7,
    }
    boundary_cases = {
        f"{2**63 - 1}.9": 2**63 - 1,
        f"{-(2**63)}.9": -(2**63),
        f"{2**63}.0": None,
    }
    invalid_cases = dict.fromkeys(["1e3", ".", "", "-", "1.2.3", "12,5", None])
    assert_maps(
        spark, cells.parse_cut_volume, truncation_cases | boundary_cases | invalid_cases
    )


def test_total_volume_is_null_only_when_final_sum_overflows_int64(spark):
    volumes = [("fits", 2**62), ("fits", 2**62), ("fits", -(2**62))] + [
        ("beyond", 2**62)
    ] * 2
    df = spark.createDataFrame(volumes, "case string, volume long").coalesce(1)
    totals_df = df.groupBy("case").agg(figures.total_volume("volume"))
    assert dict(totals_df.collect()) == {"fits": 2**62, "beyond": None}


def test_mean_is_exact_within_decimal_range(spark):
    groups = {
        "half": [0.0001, 0.0002, None],
        "huge": [1e20, 0.0003, -1e20],
        "beyond": [1e26, 1.0],
    }
    rows = [(case, value) for case, values in groups.items() for value in values]
    mean_expr = F.expr(figures.exact_mean_sql("value"))
    means_df = (
        spark.createDataFrame(rows, "case string, value double")
        .groupBy("case")
        .agg(mean_expr)
    )
    assert dict(means_df.collect()) == {"half": 0.0002, "huge": 0.0001, "beyond": None}


def test_every_vendor_suffix_is_removed(spark):
    assert_maps(
        spark, cells.ticker_of, {"A3.SA.SA": "A3", "a3.sa": "a3.sa", " A3.SA": " A3"}
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_ts = parse_timestamp("2025-03-09 02:30:00.75")
    expected_strings = {
        dst_gap_ts: "2025-03-09 02:30:00",
        parse_timestamp("2025-03-09"): "2025-03-09",
    }
    assert_maps(spark, dates.bar_date_text, expected_strings, "timestamp_ntz")
    expected_hours = {
        dst_gap_ts: parse_timestamp("2025-03-09 02"),
        parse_timestamp("1969-12-31 23:01"): parse_timestamp("1969-12-31 23"),
    }
    assert_maps(
        spark,
        lambda col: dates.floor_timestamp(col, 3600),
        expected_hours,
        "timestamp_ntz",
    )


def test_epoch_nanos_text_preserves_nanosecond_precision(spark):
    expected = {1: "1970-01-01 00:00:00.000000001", -1: "1969-12-31 23:59:59.999999999"}
    assert_maps(spark, dates.epoch_nanos_text, expected, "long")

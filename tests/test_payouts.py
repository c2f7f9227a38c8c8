"""Test back-adjustment against a simulated vendor's fully adjusted price history."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from candlemill.operators.payouts import back_adjust, find_payouts
from candlemill.operators.versions import current_bars
from candlemill.queries.monitoring import unadjusted_splits
from candlemill.queries.refining import back_adjust_history, payout_adjustments
from candlemill.reports.quality import find_suspected_splits
from tests.compare import values
from tests.rows import (
    create_bars_df,
    parse_date,
    create_raw_df,
    make_raw_row,
    series,
    list_weekdays,
)

TRADING_DAYS = list_weekdays("2024-01-02", 90)
UNADJUSTED_CLOSES = {date: random.Random(date).uniform(20, 21) for date in TRADING_DAYS}


def get_vendor_close(date, fetch_date, payouts):
    """Return the vendor's adjusted close for ``date`` as of ``fetch_date``."""
    factors = [
        factor for ex_date, factor in payouts.items() if date < ex_date <= fetch_date
    ]
    return UNADJUSTED_CLOSES[date] * math.prod(factors)


def make_downloaded_rows(ticker, payouts, fetch_dates):
    return [
        make_raw_row(
            ticker,
            date,
            get_vendor_close(date, fetch_date, payouts),
            f"{fetch_date} 22:00:00",
        )
        for fetch_date in fetch_dates
        for date in TRADING_DAYS
        if parse_date(fetch_date) - dt.timedelta(30)
        <= parse_date(date)
        < parse_date(fetch_date)
    ]


def collect_adjusted_closes(spark, rows):
    raw_df = create_raw_df(spark, rows)
    adjusted_df = back_adjust(current_bars(raw_df), find_payouts(raw_df))
    adjusted_rows = values(adjusted_df, "ticker", "data_pregao", "close")
    return {(ticker, str(date)): close for ticker, date, close in adjusted_rows}


def test_back_adjusted_history_matches_latest_vendor_prices(spark):
    cases = {
        "NONE3": ({}, TRADING_DAYS),
        "DAILY3": (
            {"2024-03-01": 0.97, "2024-03-11": 0.99, "2024-04-25": 0.5},
            TRADING_DAYS,
        ),
        "WEEKLY3": ({"2024-03-01": 0.97, "2024-04-25": 10.0}, TRADING_DAYS[4::5]),
    }
    rows = [
        row
        for ticker, case in cases.items()
        for row in make_downloaded_rows(ticker, *case)
    ]
    expected = {
        (ticker, date): get_vendor_close(date, TRADING_DAYS[-1], payouts)
        for ticker, (payouts, _) in cases.items()
        for date in TRADING_DAYS[:-1]
    }
    assert collect_adjusted_closes(spark, rows + rows[::7]) == pytest.approx(expected)
    factors = values(find_payouts(create_raw_df(spark, rows)), "factor")
    assert factors == pytest.approx([0.5, 0.97, 0.97, 0.99, 10.0])


def test_corrections_and_unit_errors_are_not_treated_as_payouts(spark):
    def inject_errors(row):
        errors = {
            ("2024-03-04", "2024-03-05"): {"close": row["close"] + 1},
            ("2024-03-06", "2024-03-12"): dict.fromkeys(
                ("open", "high", "low", "close"), 2050.0
            ),
            ("2024-03-07", "2024-03-14"): {"close": None, "low": 0.0},
        }
        return row | errors.get((row["date"], row["data_extracao"][:10]), {})

    closes = collect_adjusted_closes(
        spark,
        [inject_errors(row) for row in make_downloaded_rows("A3", {}, TRADING_DAYS)],
    )
    assert closes == {
        ("A3", date): UNADJUSTED_CLOSES[date] for date in TRADING_DAYS[:-1]
    }


def make_restated_history(ticker, closes, *downloads):
    """Build raw rows for an initial load and later downloads, each a ``{bar index: close}`` dict."""
    initial_rows = [
        make_raw_row(ticker, *bar, "2024-06-01 22:00:00")
        for bar in zip(TRADING_DAYS, closes)
    ]
    return initial_rows + [
        make_raw_row(
            ticker, TRADING_DAYS[bar_index], close, f"2024-06-03 1{hour}:00:00"
        )
        for hour, download in enumerate(downloads)
        for bar_index, close in download.items()
    ]


def test_restatements_require_evidence_but_have_no_size_or_count_limit(spark):
    clean = [10.0] * 4
    corrupted = [10.0, 100.0, 10.0, 10.0]
    cases = {
        "TIMES60": (clean, [{2: 600.0, 3: 600.0}], [600.0] * 4),
        "TIMES100": (clean, [{2: 1000.0, 3: 1000.0}], [1000.0] * 4),
        "TWICE_A_DAY": (clean, [{2: 9.0, 3: 9.0}, {2: 4.5, 3: 4.5}], [4.5] * 4),
        "LONE_QUOTE": (clean, [{3: 1000.0}], [10.0, 10.0, 10.0, 1000.0]),
        "LONE_QUOTE_THEN_MORE": (
            clean,
            [{3: 1000.0, 4: 10.0}],
            [10.0, 10.0, 10.0, 1000.0, 10.0],
        ),
        "CORRECTED": (corrupted, [{1: 10.0}], clean),
        "CORRECTED_THEN_MORE": (corrupted, [{1: 10.0}, {4: 10.0}], [10.0] * 5),
        "LANDED_MEANWHILE": (clean, [{4: 10.0}, {0: 5.0, 1: 5.0, 5: 5.0}], [5.0] * 6),
        "LONE_BUT_NEEDED": (clean, [{3: 5.0, 4: 5.1}], [5.0, 5.0, 5.0, 5.0, 5.1]),
    }
    rows = [
        row
        for ticker, case in cases.items()
        for row in make_restated_history(ticker, case[0], *case[1])
    ]
    expected = {
        (ticker, date): close
        for ticker, case in cases.items()
        for date, close in zip(TRADING_DAYS, case[2])
    }
    assert collect_adjusted_closes(spark, rows) == pytest.approx(expected)


def test_back_adjustment_reduces_split_sized_jumps_without_adding_any(
    spark, sample_dir, sample_bars
):
    adjusted = (
        back_adjust_history(spark, sample_dir)
        .orderBy("ticker", "data_pregao")
        .toPandas()
    )
    assert adjusted["landed_close"].tolist() == sample_bars["close"].tolist()
    payouts = payout_adjustments(spark, sample_dir).toPandas()
    assert (payouts["absent_at"] < payouts["applied_by"]).all()
    assert set(adjusted["ticker"][adjusted["payouts"] > 0]) <= set(payouts["ticker"])

    valid_bars = adjusted[adjusted["close"] > 0]
    log_diffs = (
        np.log(valid_bars[["landed_close", "close", "factor"]])
        .groupby(valid_bars["ticker"])
        .diff()
    )
    payout_jumps = log_diffs[log_diffs["factor"].abs() > 1e-9].abs()
    assert (
        len(payout_jumps) > 20
        and payout_jumps["close"].sum() < payout_jumps["landed_close"].sum()
    )
    assert not (
        (payout_jumps["close"] > 0.5) & (payout_jumps["landed_close"] <= 0.5)
    ).any()
    splits = unadjusted_splits(spark, sample_dir).toPandas()
    split_jumps = splits.merge(
        valid_bars[["ticker", "data_pregao"]].assign(jump=log_diffs["close"])
    )
    assert np.allclose(split_jumps["jump"], np.log(splits["factor"]), atol=0.25)


def test_only_persistent_jumps_by_an_integer_ratio_are_suspected_splits(spark):
    histories = {
        "SPLIT3": [20.0, 20.4, 20.2, 10.0, 0.0, 10.2, 10.1],
        "MERGE3": [1.0, 1.1, None, 1.0, 10.2, 9.0, 11.0],
        "BLIP3": [20.0, 20.4, 20.2, 10.0, 20.0, 20.1, 20.3],
        "CRASH3": [20.0, 20.4, 20.2, 8.0, 8.1, 8.2, 8.0],
        "CENTS3": [20.0, 20.4, 20.2, 2020.0, 2030.0, 2010.0],
        "ONCE3": [5.0],
        "LAST3": [20.0, 20.4, 20.2, 10.0],
        "FIRST3": [10.0, 20.0, 20.2, 20.1],
    }
    rows = [
        row for ticker, closes in histories.items() for row in series(ticker, closes)
    ]
    assert values(find_suspected_splits(create_bars_df(spark, rows))) == [
        ("CENTS3", parse_date("2025-01-09"), parse_date("2025-01-08"), 100.0),
        ("MERGE3", parse_date("2025-01-10"), parse_date("2025-01-09"), 10.0),
        ("SPLIT3", parse_date("2025-01-09"), parse_date("2025-01-08"), 0.5),
    ]

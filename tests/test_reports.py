"""Test reports against hand-calculated results on small inputs, focusing on boundary cases."""

import math

import pytest

from candlemill.operators import history
from candlemill.operators.refine import refine
from candlemill.reports import (
    audit,
    backtest,
    indicators,
    market,
    prices,
    quality,
    risk,
    summaries,
)
from candlemill.session import setting
from tests.compare import values
from tests.rows import (
    create_bars_df,
    parse_date,
    make_download,
    make_download_entry,
    create_input_df,
    make_series_from_returns,
    make_notification,
    create_raw_df,
    make_raw_row,
    series,
    create_symbols_df,
    list_weekdays,
)


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def versions(date, closes):
    """Return versions of one bar, downloaded on consecutive nights starting on 10 January."""
    return [
        make_raw_row("A3", date, c, f"2025-01-{10 + i} 22:00:00")
        for i, c in enumerate(closes)
    ]


def test_trailing_extremes_include_close_364_days_ago_but_not_365(spark):
    closes = {
        "2024-01-02": 9.0,
        "2024-06-03": 5.0,
        "2024-12-31": 6.0,
        "2025-01-01": 7.0,
    }
    bars = create_bars_df(spark, [make_raw_row("A3", *bar) for bar in closes.items()])
    actual = values(
        indicators.trailing_extremes(bars), "close", "year_high", "new_high", "new_low"
    )
    assert actual == [
        (5.0, 9.0, False, True),
        (6.0, 9.0, False, False),
        (7.0, 6.0, True, False),
        (9.0, None, False, False),
    ]


def test_rsi_and_atr_start_on_fifteenth_bar(spark):
    # Seven gains of 2 and seven losses of 1, then a gain of 15.
    closes = [10.0 + i // 2 + 2 * (i % 2) for i in range(15)] + [32.0]
    result = indicators.strength_and_true_range(
        create_bars_df(spark, series("A3", closes))
    )
    rows = [row[1:] for row in values(result, "data_pregao", "rsi", "atr")]
    assert rows[:14] == [(None, None)] * 14
    assert rows[14:] == approx_rows([(200 / 3, 1.5), (100 * 28 / 34.5, 34.5 / 14)])


def test_emas_are_seeded_with_first_close(spark):
    result = indicators.exponential_averages(
        create_bars_df(spark, series("A3", [1.0, 352.0]))
    )
    assert values(result, "ema_12", "ema_26", "macd", "macd_signal") == approx_rows(
        [(1, 1, 0, 0), (55, 27, 28, 5.6)]
    )


def test_crossovers_ignore_equal_averages_and_bands_require_full_window(spark):
    bars = create_bars_df(spark, series("A3", [3.0, 1.0, 1.0, 5.0, 5.0, 7.0, 3.0]))
    crossovers = indicators.average_crossovers(bars, short=1, long=2)
    assert values(crossovers, "data_pregao", "direction") == [
        (parse_date("2025-01-09"), "up"),
        (parse_date("2025-01-14"), "down"),
    ]
    bands = indicators.price_bands(bars, length=2).where("data_pregao <= '2025-01-08'")
    assert values(bands, "lower_band", "upper_band") == [
        (0.0, 4.0),
        (1.0, 1.0),
        (None, None),
    ]


def test_detects_volume_surge_at_exactly_three_times_baseline(spark):
    volumes = [10, 30, None, 60, 134]
    rows = [row | {"volume": v} for row, v in zip(series("A3", [1.0] * 5), volumes)]
    surges = indicators.volume_surges(create_bars_df(spark, rows), length=2)
    assert values(surges, "volume", "baseline", "ratio") == [(60, 20.0, 3.0)]


def test_trades_fill_on_bar_after_signal(spark):
    closes = [10, 12, 14, 8, 8, 20, 30, 33]
    opens = [10, 11, 10, 9, 5, 9, 0, 31]
    rows = [row | {"open": price} for row, price in zip(series("A3", closes), opens)]
    trades = backtest.moving_average_trades(
        create_bars_df(spark, rows + series("LATE3", [1.0, 2.0]))
    )
    assert values(trades) == [
        ("A3", parse_date("2025-01-08"), 10.0, parse_date("2025-01-10"), 5.0, 0.5, 0.5),
        ("A3", parse_date("2025-01-14"), 30.0, None, 33.0, pytest.approx(0.55), 3.3),
    ]


def test_tied_changes_share_rank_and_next_rank_is_skipped(spark):
    last_closes = {"A3": 12.0, "B3": 12.0, "C3": 11.0, "D3": 9.0}
    rows = [
        row
        for ticker, close in last_closes.items()
        for row in series(ticker, [10.0, close])
    ]
    rows += series("C3", [1.0, 2.0], "2025-02-03") + series(
        "D3", [1.0, 2.0], "2025-03-03"
    )
    ranks = market.monthly_ranks(create_bars_df(spark, rows))
    assert values(ranks, "ano_mes", "month_rank", "decile", "previous_rank") == [
        ("2025-01", 1, 1, None),
        ("2025-01", 1, 1, None),
        ("2025-01", 3, 6, None),
        ("2025-01", 4, 8, None),
        ("2025-02", 1, 1, 3),
        ("2025-03", 1, 1, None),
    ]


def test_index_excludes_price_unit_errors_and_returns_across_gaps(spark):
    rows = series("A3", [10.0, 11.0, 33.0]) + series("B3", [10.0, 13.0, 1300.0])
    index = market.equal_weight_index(
        create_bars_df(spark, rows + series("C3", [1.0, None, 2.0]))
    )
    assert values(index, "index_level", "members") == approx_rows(
        [(100, 0), (120, 2), (360, 1)]
    )


def test_breadth_top_movers_and_turnover_for_single_day(spark):
    returns = {"A3": 0.2, "B3": 0.2, "C3": -0.5, "D3": 0.0}
    rows = [
        row
        for ticker, ret in returns.items()
        for row in make_series_from_returns(ticker, [ret])
    ]
    bars = create_bars_df(spark, rows)
    symbols = create_symbols_df(spark)
    breadth_columns = ["advancing", "declining", "unchanged", "advance_decline_line"]
    assert values(market.breadth(bars), *breadth_columns) == [(2, 1, 1, 1)]
    movers = values(
        market.top_movers(bars, symbols, count=1), "board", "ticker", "change_pct"
    )
    assert movers == [
        ("gainers", "A3", 20),
        ("losers", "C3", -50),
        ("most_traded", "A3", 20),
    ]
    totals = values(
        market.company_turnover(bars, symbols), "tickers", "total_volume", "turnover"
    )
    assert totals == [(4, 400, 3900.0)] * 4


def test_max_drawdown_uses_latest_peak_and_earliest_trough(spark):
    rows = series("A3", [8.0, 8.0, 6.0, 6.0, 8.0]) + series("B3", [1.0, 2.0])
    assert values(risk.max_drawdown(create_bars_df(spark, rows))) == [
        (
            "A3",
            25.0,
            parse_date("2025-01-07"),
            parse_date("2025-01-08"),
            parse_date("2025-01-10"),
        ),
        ("B3", 0.0, None, None, None),
    ]


def test_beta_and_tail_risk_require_twenty_returns(spark):
    returns = [(i - 10) / 100 for i in range(20)]
    rows = make_series_from_returns("A3", returns) + make_series_from_returns(
        "B3", [3 * ret for ret in returns]
    )
    bars = create_bars_df(
        spark, rows + make_series_from_returns("C3", returns[:19], "2025-01-06")
    )
    assert values(risk.market_beta(bars), "beta", "r_squared") == approx_rows(
        [(0.5, 1), (1.5, 1)]
    )
    profile = values(risk.risk_profile(bars), "volatility", "median_move", "tail_move")
    assert profile == approx_rows(
        [(math.sqrt(35), -1, -10), (3 * math.sqrt(35), -3, -30)]
    )


def test_forward_fill_returns_and_resampling_across_weekend(spark):
    rows = [
        make_raw_row("A3", "2025-01-31", 8.0, open=None),
        make_raw_row("A3", "2025-02-03", 10.0, open=9),
    ]
    bars = create_bars_df(spark, rows)
    filled = values(prices.forward_fill_prices(bars), "close", "age_days")
    assert filled == [(8, 0), (8, 1), (8, 2), (10, 0)]
    returns = values(
        prices.compute_returns(bars),
        "days_since",
        "return_pct",
        "overnight_pct",
        "rebased",
    )
    assert returns == [(3, 25.0, 12.5, 125.0), (None, None, None, 100.0)]
    resampled = prices.resample(bars, ("week", "year"))
    assert values(resampled, "period_start", "open", "close", "volume") == [
        (parse_date("2025-01-01"), 9.0, 10.0, 200),
        (parse_date("2025-01-27"), None, 8.0, 100),
        (parse_date("2025-02-03"), 9.0, 10.0, 100),
    ]


def test_bar_is_late_when_delay_is_at_least_two_days(spark):
    fetch_times = ["2025-01-06 22:00:00", "2025-01-07 23:59:59", "2025-01-08 00:00:00"]
    rows = [
        make_raw_row(f"T{i}", "2025-01-06", 1.0, fetched_at)
        for i, fetched_at in enumerate(fetch_times)
    ]
    delays = audit.landing_delays(create_raw_df(spark, rows))
    assert values(delays) == [
        (parse_date("2025-01-06"), 3, 1, 172_799, 172_800, 172_800)
    ]


def test_reverting_to_earlier_values_creates_revision_and_restatement(spark):
    raw = create_raw_df(spark, versions("2025-01-06", [4.0, 4.0, 2.0, 4.0]))
    assert values(
        history.build_revision_history(raw),
        "revision",
        "close",
        "downloads",
        "valid_to",
    ) == [
        (1, 4.0, 2, "2025-01-12 22:00:00"),
        (2, 2.0, 1, "2025-01-13 22:00:00"),
        (3, 4.0, 1, None),
    ]
    assert values(audit.find_restatements(raw), "median_ratio") == [0.5, 2.0]


def test_point_in_time_average_ignores_later_corrections(spark):
    rows = [
        *versions("2025-01-06", [2.0, 4.0, 8.0]),
        versions("2025-01-07", [None, 6.0])[1],
    ]
    averages = history.point_in_time_averages(create_raw_df(spark, rows))
    assert values(averages, "average_then", "average_now") == [(2.0, 8.0), (5.0, 7.0)]


def test_reconciliation_covers_all_raw_rows_and_notifications(spark):
    rows = versions("2025-01-06", [1.0, 2.0]) * 2 + versions("2025-01-07", [None])
    raw = create_raw_df(spark, rows + versions("NaT", [1.0]))
    assert values(audit.reconcile_rows(raw)) == [
        ("2025-01-10", 4, 1, 1, 1, 1, 0),
        ("2025-01-11", 2, 0, 1, 0, 0, 1),
    ]
    notifications = [
        make_notification(day, "2025-01-10 23:00", "A3", f"2025-01-0{day}")
        for day in (6, 7, 8)
    ]
    events = create_input_df(spark, "arrival_events", notifications)
    files = audit.reconcile_arrivals(events, raw, parse_date("2025-01-01"))
    statuses = [status for _, status in values(files, "data_particao", "status")]
    assert statuses == ["unannounced", "matched", "orphan", "unannounced"]


def test_download_health_counts_distinct_days_in_custom_range(spark):
    dates = ["2025-01-01", "2025-01-02", "2025-01-02", "2025-03-07", None]
    rows = [
        make_download(
            1,
            "A3.SA",
            "2025-04-02 22:00",
            [make_download_entry(date, 1.0) for date in dates],
        ),
        make_download(
            2, "A3.SA", "2025-04-02 23:00", [make_download_entry("2025-03-07", 1.0)]
        ),
        make_download(3, "B3.SA", "2025-04-02 22:00", None),
        make_download(4, "C3.SA", "2025-04-02 22:00", []),
    ]
    symbols = create_symbols_df(spark, "A3", "B3", "C3", "D3")
    health = audit.download_health(
        create_input_df(spark, "downloads", rows * 2), symbols, days=90
    )
    assert [row[1:] for row in values(health)] == [
        ("A3", 2, 0, 2, 2, "ok"),
        ("B3", 1, 1, 0, 0, "failed"),
        ("C3", 1, 0, 0, 0, "empty"),
        ("D3", 0, 0, 0, 0, "missing"),
    ]


def test_detects_gaps_and_staleness_and_builds_repair_requests(spark):
    days = [parse_date(date) for date in list_weekdays("2025-01-06", 5)]
    rows = series("A3", [1.0] * 5) + series("B3", [None, 1.0, None, -1.0])
    bars = create_bars_df(spark, rows)
    symbols = create_symbols_df(spark, "A3", "B3", "NEVER3")
    assert values(quality.find_rule_violations(bars), "rule") == ["non_positive_price"]
    assert values(quality.find_session_gaps(bars), "gap_start", "missing_days") == [
        (days[2], 1)
    ]
    assert values(
        quality.compute_freshness(bars, symbols), "days_behind", "coverage", "status"
    ) == [
        (0, 1.0, "current"),
        (1, 2 / 3, "stale"),
        (None, None, "no_data"),
    ]
    assert values(quality.build_repair_requests(bars, symbols)) == [
        ("B3", "B3.SA", days[2], days[4], 2, 1),
        ("NEVER3", "NEVER3.SA", days[0], days[4], 5, 0),
    ]


def test_price_spike_and_stale_quote_thresholds(spark):
    baseline = [9.0] * 4 + [10.0] * 2 + [11.0] * 3
    rows = series("AT3", [*baseline, 20.0]) + series("ABOVE3", [*baseline, 20.5])
    bars = create_bars_df(spark, rows + series("STILL3", [1.0] + [2.0] * 5))
    assert values(quality.find_price_spikes(bars), "ticker", "score") == [
        ("ABOVE3", 10.5)
    ]
    assert values(quality.find_stale_quote_runs(bars), "ticker", "bars", "ongoing") == [
        ("STILL3", 5, True)
    ]


def test_ticker_summary_is_sorted_across_partitions(spark):
    rows = [
        row for i in range(40) for row in make_series_from_returns(f"T{i}", [i / 100])
    ]
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        summary = summaries.ticker_summary(refine(create_raw_df(spark, rows))).collect()
    assert [(row.position, row.media_variacao) for row in summary] == [
        (position, 40 - position) for position in range(1, 41)
    ]

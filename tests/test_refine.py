"""Test the raw-to-refined transformation rules."""

import math

import pytest

from candlemill.operators.conform import conform_raw, normalize_columns
from candlemill.operators.refine import as_bars, refine, refine_bars
from candlemill.schemas import RAW_SCHEMA, REFINED_SCHEMA, SchemaError, check_schema
from tests.compare import assert_same_rows, values
from tests.odd_tables import make_edge_case_raw_rows
from tests.rows import (
    parse_date,
    create_input_df,
    parse_timestamp,
    create_raw_df,
    make_raw_row,
    series,
)

# Exchange quotes for ABEV3: date, close, open, high, low and volume.
QUOTES = [
    (
        "2026-01-28",
        14.949999809265137,
        15.0,
        15.119999885559082,
        14.8100004196167,
        23714500,
    ),
    (
        "2026-01-29",
        14.760000228881836,
        15.010000228881836,
        15.0600004196167,
        14.600000381469727,
        33726800,
    ),
    (
        "2026-01-30",
        14.850000381469727,
        14.760000228881836,
        14.970000267028809,
        14.75,
        40087800,
    ),
    (
        "2026-02-02",
        15.0600004196167,
        14.979999542236328,
        15.180000305175781,
        14.84000015258789,
        19323000,
    ),
    (
        "2026-02-03",
        15.380000114440918,
        15.140000343322754,
        15.390000343322754,
        15.079999923706055,
        32249800,
    ),
    (
        "2026-02-04",
        15.300000190734863,
        15.279999732971191,
        15.430000305175781,
        15.210000038146973,
        27049700,
    ),
    (
        "2026-02-05",
        15.479999542236328,
        15.399999618530273,
        15.520000457763672,
        15.180000305175781,
        26311400,
    ),
]


def collect_by_date(refined_df, *columns):
    rows = values(refined_df, "data_pregao", *columns)
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_known_quotes_produce_published_metrics(spark):
    rows = [
        make_raw_row(
            "ABEV3",
            date,
            close,
            **dict(zip(("open", "high", "low", "volume"), other_fields)),
        )
        for date, close, *other_fields in QUOTES
    ]
    refined_df = refine(create_raw_df(spark, rows))
    assert collect_by_date(
        refined_df, "media_movel_5d", "variacao_diaria_pct", "amplitude_diaria"
    ) == [
        (14.95, -0.3333, 0.31),
        (14.855, -1.6656, 0.46),
        (14.8533, 0.6098, 0.22),
        (14.905, 0.5341, 0.34),
        (15.0, 1.5852, 0.31),
        (15.07, 0.1309, 0.22),
        (15.214, 0.5195, 0.34),
    ]
    assert (
        collect_by_date(refined_df, *REFINED_SCHEMA.names[10:16])[:3]
        == [("2026-01", 14.8533, 15.12, 14.6, 97529100, 3)] * 3
    )


def test_moving_average_counts_bars_across_gaps_and_month_ends(spark):
    rows = series("A3", [1.0, 2.0, None, 3.0], "2024-01-30") + series(
        "A3", [4.0, 5.0, 6.0]
    )
    assert collect_by_date(refine(create_raw_df(spark, rows)), "media_movel_5d") == [
        1,
        1.5,
        2,
        2.5,
        3,
        4,
    ]


def test_latest_version_overwrites_or_deletes_bar(spark):
    rows = [
        make_raw_row("A3", "2025-02-03", 2.0, "2025-02-05 22:00:00", volume=None),
        make_raw_row("A3", "2025-02-03", 1.0, "2025-02-04 22:00:00"),
        make_raw_row("A3", "2025-02-04", 3.0, "2025-02-05 22:00:00"),
        make_raw_row("A3", "2025-02-04", math.nan, "2025-02-06 22:00:00"),
    ]
    refined_df = refine(create_raw_df(spark, rows))
    assert collect_by_date(refined_df, "preco_fechamento", "volume_total_mes") == [
        (2.0, None)
    ]


def test_text_rows_are_dropped_only_for_invalid_date_close_or_ticker(spark):
    rows = [
        make_raw_row("A3", "2026-01-30", "11.0", open="10.0", volume="100"),
        make_raw_row("A3", "2026-02-02", "13.0", open="0.0", volume="12.7"),
        make_raw_row("A3", "2026-02-03", "12.5", open=None, volume="x"),
        make_raw_row("A3", "2026-02-04", "n/d", volume="1"),
        make_raw_row("A3", "bad", "1", volume="1"),
        make_raw_row(None, "2026-02-05", "1", volume="1"),
    ]
    refined_df = refine(conform_raw(create_input_df(spark, "text_bars", rows)))
    assert collect_by_date(
        refined_df, "media_movel_5d", "variacao_diaria_pct", "volume_negociado"
    ) == [
        (11.0, 10.0, 100),
        (12.0, None, None),
        (12.1667, None, None),
    ]


def test_refine_is_invariant_to_row_order_duplicates_and_partitioning(spark):
    rows = make_edge_case_raw_rows()
    shuffled_df = create_raw_df(spark, rows[::-1] + rows).repartition(5)
    assert values(refine(shuffled_df)) == values(refine(create_raw_df(spark, rows)))


def test_refine_is_idempotent(spark):
    refined_df = refine(create_raw_df(spark, make_edge_case_raw_rows()))
    assert_same_rows(refine_bars(as_bars(refined_df)), refined_df)


@pytest.mark.parametrize(
    "kind, date",
    [
        ("date", parse_date("2025-03-09")),
        ("timestamp_ntz", parse_timestamp("2025-03-09 02:30")),
        ("long", 20_156 * 86_400 * 10**9),
    ],
)
def test_conform_handles_supported_date_types(spark, kind, date):
    schema = (
        f"Date {kind}, Open int, High float, Low string, Close double, Volume double, "
        "Ticker string, data_extracao timestamp_ntz, `Lot Size` int"
    )
    row = (
        date,
        1,
        2.5,
        "0.5",
        2.0,
        7.9,
        "A3",
        parse_timestamp("2025-03-10 22:00:00.5"),
        100,
    )
    conformed_df = check_schema(
        conform_raw(spark.createDataFrame([row], schema)), RAW_SCHEMA
    )
    assert values(conformed_df.drop("date")) == [
        (1.0, 2.5, 0.5, 2.0, 7, "A3", "2025-03-10 22:00:00", "2025-03-09")
    ]


def test_multiindex_column_names_are_flattened_to_field_name(spark):
    df = spark.createDataFrame([(1, 2)], ["('Date', '')", "('Adj Close', 'A3.SA')"])
    assert normalize_columns(df).columns == ["date", "adj_close"]


def test_schema_errors_report_duplicate_missing_and_mistyped_columns(spark):
    with pytest.raises(SchemaError, match="clashing columns: Adj Close, adj_close"):
        conform_raw(spark.createDataFrame([(1, 2)], ["Adj Close", "adj_close"]))
    with pytest.raises(SchemaError, match="missing columns: close, ticker"):
        conform_raw(create_raw_df(spark, []).drop("close", "ticker"))
    with pytest.raises(SchemaError, match="volume should be bigint but is string"):
        check_schema(create_input_df(spark, "text_bars", []), RAW_SCHEMA)

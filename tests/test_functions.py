"""Cleaning, parsing and display formats on hand-written values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tenderlens.functions import cleaning
from tenderlens.functions import (
    format_bids,
    bubble_radius,
    format_date,
    excerpt,
    file_stamp,
    footer_stamp,
    heat_weight,
    format_money,
    normalize_header,
    null_if_missing,
    parse_amount,
    parse_number,
    parse_timestamp,
    status_color,
)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_header(spark):
    got = one_column(spark, [" Monto Adjudicado ", "A  B", "Región", "\tfecha cierre\r"], "string", normalize_header)
    assert got == ["monto_adjudicado", "a__b", "región", "fecha_cierre"]


def test_parse_number_rejects_everything_but_plain_decimals(spark):
    values = [" 12 ", "1e3", "3.0", ".5", "-2.", "1,000", "Q5", "1d", "NaN", "inf", "", "tres", None]
    got = one_column(spark, values, "string", parse_number)
    assert got == [12.0, 1000.0, 3.0, 0.5, -2.0, None, None, None, None, None, None, None, None]


def test_parse_amount_rounds_half_up_exactly(spark):
    values = ["1.005", "-1.005", "2.675", "1e3", "1e30", "12,5"]
    got = one_column(spark, values, "string", parse_amount)
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.68"), Decimal("1000.00"), None, None]


def test_parse_timestamp_accepts_only_iso_forms(spark):
    values = ["2024-01-05", " 2024-01-05 10:11:12 ", "2024-01-05T10:11:12", "2024-02-30", "05/01/2024", "2024/01/05", "", None]
    got = one_column(spark, values, "string", parse_timestamp)
    assert got == [
        dt.datetime(2024, 1, 5),
        dt.datetime(2024, 1, 5, 10, 11, 12),
        dt.datetime(2024, 1, 5, 10, 11, 12),
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_timestamp_with_explicit_format(spark):
    got = one_column(spark, ["05/01/2024", "2024-01-05"], "string", lambda c: parse_timestamp(c, "dd/MM/yyyy"))
    assert got == [dt.datetime(2024, 1, 5), None]


def test_null_if_missing(spark):
    got = one_column(spark, ["", "NA", "n/a", "#N/A", " NA", "x"], "string", null_if_missing)
    assert got == [None, None, None, None, " NA", "x"]


def test_money_text(spark):
    values = [Decimal("1234.5"), Decimal("-1234.5"), Decimal("0"), None, Decimal("1234567.89")]
    got = one_column(spark, values, "decimal(18,2)", format_money)
    assert got == ["Q1,234.50", "Q-1,234.50", "Q0.00", None, "Q1,234,567.89"]


def test_bids_text_rounds_half_to_even(spark):
    got = one_column(spark, [3.0, -1.0, 2.5, 3.5, None], "double", format_bids)
    assert got == ["3", "-1", "2", "4", None]


def test_excerpt_always_adds_ellipsis(spark):
    values = ["abc", "x" * 100, "y" * 101, "é" * 150, None]
    got = one_column(spark, values, "string", excerpt)
    assert [None if g is None else len(g) for g in got] == [6, 103, 103, 103, None]
    assert got[0] == "abc..."


def test_date_text(spark):
    got = one_column(spark, [dt.datetime(2024, 3, 5, 23, 59), None], "timestamp_ntz", format_date)
    assert got == ["05/03/2024", "N/A"]


def test_heat_weight_clamps_and_keeps_null(spark):
    values = ["-1", "99999", "199999.99", "200000", "9000000", None]
    got = one_column(spark, [None if v is None else Decimal(v) for v in values], "decimal(18,2)", heat_weight)
    assert got == [1, 1, 1, 2, 50, None]


def test_bubble_radius_clamps(spark):
    values = ["0", "299999", "300000", "2000000", "9000000"]
    got = one_column(spark, [Decimal(v) for v in values], "decimal(28,2)", bubble_radius)
    assert got == [5, 5, 6, 40, 40]


def test_status_color(spark):
    values = ["Adjudicado", "Evaluacion", "En Proceso", "Finalizado", "Evaluación", "ADJUDICADO", None]
    got = one_column(spark, values, "string", status_color)
    assert got == ["green", "orange", "blue", "purple", "gray", "gray", "gray"]


def test_run_stamps(spark):
    ts = [dt.datetime(2026, 6, 30, 7, 5, 9, 123456)]
    assert one_column(spark, ts, "timestamp_ntz", file_stamp) == ["20260630"]
    assert one_column(spark, ts, "timestamp_ntz", footer_stamp) == ["2026-06-30 07:05:09"]


def test_stamps_do_not_depend_on_the_session_time_zone(spark):
    # 2024-03-10 02:30 does not exist in New York local time (daylight-saving gap).
    ts = [dt.datetime(2024, 3, 10, 2, 30, 15), dt.datetime(7, 1, 2, 3, 4, 5)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one_column(spark, ts, "timestamp_ntz", footer_stamp) == ["2024-03-10 02:30:15", "0007-01-02 03:04:05"]
        assert one_column(spark, ts, "timestamp_ntz", format_date) == ["10/03/2024", "02/01/0007"]
        assert one_column(spark, ts, "timestamp_ntz", file_stamp) == ["20240310", "00070102"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parse_with_format_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_column(
            spark,
            ["10/03/2024 02:30:00", "01/01/1969 23:59:59", "31/02/2024 00:00:00", "x"],
            "string",
            lambda c: parse_timestamp(c, "dd/MM/yyyy HH:mm:ss"),
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(1969, 1, 1, 23, 59, 59), None, None]


def test_numbers_beyond_their_type(spark):
    texts = ["1e999", "-1e999", "1e-10000000", "0e99999999", "5e99999999", "1e-3", "2.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(cleaning.parse_number("t").alias("n"), cleaning.parse_amount("t").alias("a")).collect()
    assert [r["n"] for r in rows] == [None, None, 0.0, 0.0, None, 0.001, 2.5]
    assert [None if r["a"] is None else str(r["a"]) for r in rows] == [None, None, "0.00", "0.00", None, "0.00", "2.50"]

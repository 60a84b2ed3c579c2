"""Department lookup, map layers, regex search and the alert cut-off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text, tenders
from tenderlens.operators import alerts, filters, geo

FALLBACK = (15.5, -90.25)


@pytest.fixture()
def gazetteer(spark):
    return spark.createDataFrame(
        [("Petén", 16.9, -89.9), ("Guatemala", 14.6, -90.5)], "department string, lat double, lon double"
    )


def points(df):
    return {r["department"]: (r["lat"], r["lon"]) for r in df.collect()}


def test_locate_known_unknown_and_null(spark, gazetteer):
    df = tenders(spark, {"department": "Petén"}, {"department": "Peten"}, {"department": "Desconocido"}, {"department": None})
    got = points(geo.locate(df, gazetteer))
    assert got == {"Petén": (16.9, -89.9), "Peten": FALLBACK, "Desconocido": FALLBACK, None: (None, None)}
    folded = points(geo.locate(df, gazetteer, fold_accents=True))
    assert folded["Peten"] == (16.9, -89.9)
    assert folded["Desconocido"] == FALLBACK
    assert filters.drop_unlocated(geo.locate(df, gazetteer)).count() == 3


def test_locate_broadcasts_the_gazetteer(spark, gazetteer):
    df = tenders(spark, {"department": "Petén"})
    plan = plan_text(geo.locate(df, gazetteer))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_known_departments_and_bubbles(spark, gazetteer):
    df = tenders(
        spark,
        {"department": "Petén", "amount": Decimal("1234567.5")},
        {"department": "Peten", "amount": Decimal("100")},
        {"department": "Guatemala", "amount": Decimal("-10")},
    )
    located = geo.locate(df, gazetteer)
    bubbles = {r["department"]: r for r in geo.department_bubbles(located, gazetteer).collect()}
    assert set(bubbles) == {"Petén", "Guatemala"}
    assert bubbles["Petén"]["label"] == "Petén: Q1,234,567.50"
    assert bubbles["Petén"]["radius"] == 24
    assert bubbles["Guatemala"]["label"] == "Guatemala: Q-10.00"
    assert bubbles["Guatemala"]["radius"] == 5
    unmatched = geo.unmatched_departments(df, gazetteer).collect()
    assert [(r["department"], r["n_tenders"]) for r in unmatched] == [("Peten", 1)]


def test_heat_points_sum_weights_per_point(spark, gazetteer):
    df = tenders(
        spark,
        {"department": "Petén", "amount": Decimal("250000")},
        {"department": "Petén", "amount": Decimal("-5")},
        {"department": "Peten", "amount": Decimal("99000000")},
        {"department": "Zacapa", "amount": Decimal("100000")},
    )
    heat = {(r["lat"], r["lon"]): r["weight"] for r in geo.heat_points(geo.locate(df, gazetteer)).collect()}
    assert heat == {(16.9, -89.9): 3, FALLBACK: 51}


def test_map_center_and_coverage(spark, gazetteer):
    df = tenders(spark, {"department": "Petén"}, {"department": "Guatemala"}, {"department": "X"})
    c = geo.map_center(geo.locate(df, gazetteer)).first()
    assert c["lat"] == pytest.approx((16.9 + 14.6 + 15.5) / 3)
    assert c["lon"] == pytest.approx((-89.9 - 90.5 - 90.25) / 3)
    cov = geo.mapping_coverage(geo.locate(df, gazetteer)).first()
    assert (cov["n_mapped"], cov["n_tenders"]) == (3, 3)
    empty = geo.map_center(geo.locate(df.where("1 = 0"), gazetteer)).first()
    assert (empty["lat"], empty["lon"]) == (None, None)


def test_marker_records_leave_out_missing_parts(spark, gazetteer):
    df = tenders(spark, {"supplier": None, "municipality": None, "status": "Evaluación", "awarded_at": None})
    r = geo.marker_records(geo.locate(df, gazetteer)).first()
    assert r["tooltip"] == f"NOG: {r['tender_id']}"
    assert r["location"] == "Alta Verapaz"
    assert r["color"] == "gray"
    assert r["awarded_text"] == "N/A"


def matches(spark, descriptions, pattern, regex=True):
    df = tenders(spark, *[{"description": d} for d in descriptions])
    return sorted(r["description"] for r in filters.search(df, pattern, regex).collect())


def test_search_is_a_unicode_case_insensitive_regex(spark):
    assert matches(spark, ["PETÉN"], "petén") == ["PETÉN"]
    assert matches(spark, ["PETÉN"], "p.t") == ["PETÉN"]
    assert matches(spark, ["PETÉN"], "peten") == []
    assert matches(spark, ["100% FINANCIADO", "100 X"], "100%") == ["100% FINANCIADO"]
    assert matches(spark, ["A (FASE II)", "FASE"], "(fase", regex=False) == ["A (FASE II)"]
    with pytest.raises(ValueError):
        filters.validate_search(spark, "(")


def test_search_on_id_when_description_is_null(spark):
    df = tenders(spark, {"description": None, "tender_id": "55600001"}, {"description": None, "tender_id": "1"})
    assert [r["tender_id"] for r in filters.search(df, "556").collect()] == ["55600001"]
    assert filters.search(df, "").count() == 2
    assert filters.search(df, None).count() == 2


def test_stale_pending_cutoff_keeps_time_of_day(spark):
    as_of = dt.datetime(2026, 6, 30, 12, 0, 0)
    edge = as_of - dt.timedelta(days=90)
    df = tenders(
        spark,
        {"status": "Evaluacion", "awarded_at": edge},
        {"status": "En Proceso", "awarded_at": edge - dt.timedelta(seconds=1)},
        {"status": "Evaluación", "awarded_at": edge - dt.timedelta(days=9)},
        {"status": "Evaluacion", "awarded_at": None},
    )
    flagged = alerts.stale_pending_alert(df, as_of).collect()
    assert [r["status"] for r in flagged] == ["En Proceso"]


def test_pending_alert_needs_close_date_and_null_keeping_filters(spark):
    df = tenders(
        spark,
        {"status": "Evaluacion", "awarded_at": None, "amount": None, "closed_at": dt.datetime(2025, 1, 1)},
    )
    as_of = dt.datetime(2026, 1, 1)
    assert alerts.stale_pending_alert(filters.filtered(df), as_of).count() == 0
    assert alerts.stale_pending_alert(df, as_of, date_col="closed_at").count() == 1


def test_single_bid_alert_only_exactly_one(spark):
    df = tenders(spark, *[{"bid_count": b} for b in (0.0, 1.0, 1.5, 2.0, None, -1.0)])
    assert [r["tender_id"] for r in alerts.single_bid_alert(df).collect()] == ["10000002"]
    counts = alerts.alert_counts(df, dt.datetime(2026, 1, 1)).first()
    assert (counts["n_single_bid"], counts["n_stale_pending"]) == (1, 0)


def test_no_python_udf_in_any_operator(spark, gazetteer):
    df = filters.search(filters.filtered(tenders(spark, {})), "escuela")
    plan = plan_text(geo.marker_records(geo.locate(df, gazetteer)).select(F.col("tender_id")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

"""Indicators and rankings: NULL keys, empty input, ties and totals that add up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.helpers import plan_text, tenders

from tenderlens.operators import filters, history, metrics
from tenderlens.plans import indicators
from tenderlens.sources.tables import read_tender_records


def test_supplier_less_row_counts_in_total_but_is_not_ranked(spark):
    df = tenders(
        spark,
        {"supplier": None, "amount": Decimal("900")},
        {"supplier": "A", "amount": Decimal("10")},
        {"supplier": "B", "amount": Decimal("20")},
    )
    k = metrics.kpis(df).first()
    assert k["total_amount"] == Decimal("930.00") and k["n_suppliers"] == 2
    top = [r["supplier"] for r in metrics.top_suppliers(df).collect()]
    assert top == ["B", "A"]


def test_ties_break_by_name(spark):
    rows = [{"supplier": f"S{i:02d}", "amount": Decimal("5")} for i in range(11)]
    top = [r["supplier"] for r in metrics.top_suppliers(tenders(spark, *rows)).collect()]
    assert top == [f"S{i:02d}" for i in range(10)]


def test_empty_input(spark):
    df = tenders(spark, {}).where("1 = 0")
    k = metrics.kpis(df).first()
    assert (k["n_tenders"], k["total_amount"], k["avg_amount"], k["n_suppliers"]) == (0, Decimal("0.00"), None, 0)
    assert metrics.count_by_year(df).count() == 0
    assert metrics.load_report(df).first()["is_empty"] is True


def test_parts_add_up_to_kpis(spark, tables_dir):
    f = filters.filtered(read_tender_records(spark, tables_dir))
    k = metrics.kpis(f).first()
    assert sum(r["n_tenders"] for r in metrics.count_by_year(f).collect()) == k["n_tenders"]
    assert sum(r["total_amount"] for r in metrics.amount_by_region(f).collect()) == k["total_amount"]
    dist = metrics.status_distribution(f).collect()
    assert sum(r["n_tenders"] for r in dist) == k["n_tenders"]
    assert abs(sum(r["share"] for r in dist) - 1.0) < 1e-9


def test_search_does_not_change_kpis(spark):
    df = tenders(spark, {"description": "ESCUELA"}, {"description": "PUENTE"}, {"description": "MERCADO"})
    assert metrics.kpis(df).first()["n_tenders"] == 3
    assert metrics.overall_summary(filters.search(df, "escuela")).first()["n_tenders"] == 1


def test_result_does_not_depend_on_partitioning(spark, tables_dir):
    f = filters.filtered(read_tender_records(spark, tables_dir))
    a = metrics.kpis(f).first()
    b = metrics.kpis(f.repartition(13)).first()
    assert a == b
    assert metrics.amount_by_region(f).collect() == metrics.amount_by_region(f.repartition(3)).collect()


def test_approx_supplier_count_within_five_percent(spark):
    root = os.environ["TEST_DATA_DIR"]
    f = filters.filtered(read_tender_records(spark, os.path.join(root, "sf0.01")))
    exact = metrics.kpis(f).first()["n_suppliers"]
    est = metrics.approx_supplier_count(f).first()["n_suppliers_est"]
    assert abs(est - exact) <= 0.05 * exact
    doubled = metrics.approx_supplier_count(f.unionByName(f)).first()["n_suppliers_est"]
    assert abs(doubled - exact) <= 0.05 * exact


def test_latest_versions_pick_the_last_arrival(spark):
    import datetime as dt

    df = tenders(
        spark,
        {"tender_id": "1", "status": "Evaluacion", "received_at": dt.datetime(2024, 1, 1)},
        {"tender_id": "1", "status": "Adjudicado", "received_at": dt.datetime(2024, 3, 1)},
        {"tender_id": "1", "status": "Adjudicado", "received_at": dt.datetime(2024, 3, 1)},
        {"tender_id": "2", "status": "En Proceso", "received_at": dt.datetime(2023, 1, 1)},
    )
    got = {r["tender_id"]: r["status"] for r in metrics.latest_versions(df).collect()}
    assert got == {"1": "Adjudicado", "2": "En Proceso"}
    assert metrics.latest_versions(df).columns == df.columns


def test_supplier_concentration(spark):
    df = tenders(
        spark,
        {"department": "Petén", "supplier": "A", "amount": Decimal("30")},
        {"department": "Petén", "supplier": "B", "amount": Decimal("10")},
        {"department": "Petén", "supplier": None, "amount": Decimal("999")},
        {"department": "Zacapa", "supplier": "C", "amount": Decimal("5")},
        {"department": "Zacapa", "supplier": "B", "amount": Decimal("5")},
    )
    got = {r["department"]: r for r in metrics.supplier_concentration(df).collect()}
    assert got["Petén"]["top_supplier"] == "A" and got["Petén"]["top_share"] == 0.75
    assert abs(got["Petén"]["hhi"] - 6250.0) < 1e-9
    assert got["Zacapa"]["top_supplier"] == "B" and abs(got["Zacapa"]["hhi"] - 5000.0) < 1e-9


def test_load_report_ends_the_run_on_empty_input(spark, scratch):
    tenders(spark).write.parquet(f"{scratch}/tender_records.parquet")
    with pytest.raises(ValueError, match="no tender rows"):
        indicators.load_report(spark, scratch)


def test_an_amount_of_exactly_ten_times_the_median_is_no_outlier(spark):
    rows = tenders(spark, *({"amount": Decimal(a)} for a in ("0.09", "0.09", "0.09", "0.90", "0.91")))
    assert [r["amount"] for r in history.amount_outliers(rows).collect()] == [Decimal("0.91")]
    even = tenders(spark, *({"amount": Decimal(a)} for a in ("0.01", "0.02", "0.15", "0.16")))
    assert history.amount_outliers(even, factor=1.5).count() == 2


def test_a_supplier_with_more_corrections_than_awards_holds_no_share(spark):
    df = tenders(spark, {"supplier": "A", "amount": Decimal("100")}, {"supplier": "B", "amount": Decimal("-90")})
    (row,) = metrics.supplier_concentration(df).collect()
    assert (row["n_suppliers"], row["top_share"], row["hhi"], row["total_amount"]) == (2, 1.0, 10_000.0, Decimal("100.00"))


def test_sketches_of_many_values_stay_within_their_error(spark):
    # Far more project types than the sketches track; the first few are common.
    counts = {f"type {i}": 400 - 30 * i if i < 10 else 1 for i in range(3000)}
    rows = [(dt.datetime(2020 + n % 4, 5, 1), name) for name, count in counts.items() for n in range(count)]
    df = spark.createDataFrame(rows, "awarded_at timestamp_ntz, project_type string")
    tracked = 512
    sketches = metrics.frequency_sketches(df, ["project_type"], tracked)
    assert sketches.count() == 4
    top = metrics.top_from_sketches(sketches, 2021, 2022, 5, tracked).orderBy("place").collect()
    true = {name: sum(n % 4 in (1, 2) for n in range(count)) for name, count in counts.items()}
    allowed = 3.5 / tracked * sum(true.values())
    assert [r["value"] for r in top] == [f"type {i}" for i in range(5)]
    assert all(abs(r["n_tenders"] - true[r["value"]]) <= allowed for r in top)


def assert_rows_are_dealt_before_they_are_compared(df):
    """No task gathers the rows of the files it reads; the top of a plan's tree runs last."""
    tree = plan_text(df).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and tree.rindex("Aggregate") < tree.index("Exchange")


def test_repeats_are_dropped_after_the_shuffle(spark):
    records = tenders(spark, {"tender_id": "1"}, {"tender_id": "1"}, {"tender_id": "1", "village": "X"}, {"tender_id": "2"})
    distinct = history.without_repeats(records)
    assert_rows_are_dealt_before_they_are_compared(distinct)
    assert sorted((r["tender_id"], r["village"] or "") for r in distinct.collect()) == [("1", ""), ("1", "X"), ("2", "")]


def test_latest_versions_are_picked_after_the_shuffle(spark):
    assert_rows_are_dealt_before_they_are_compared(metrics.latest_versions(tenders(spark, {}, {})))

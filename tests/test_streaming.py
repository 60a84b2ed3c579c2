"""Streaming indicators and ingest survive a stop and restart without loss or doubling."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from tenderlens.operators import alerts, filters, metrics
from tenderlens.streaming import overdue
from tenderlens.streaming import records as live
from tests.helpers import plan_text, tenders


def deliver(df, landing, name):
    """Write one Parquet file into the landing folder (via a staging folder)."""
    staging = landing + "-staging-" + name
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(staging, part), os.path.join(landing, name + ".parquet"))


def waves(spark):
    first = tenders(
        spark,
        {"supplier": "A", "amount": Decimal("10"), "bid_count": 1.0},
        {"supplier": None, "amount": Decimal("5")},
        {"department": None},
    )
    second = tenders(
        spark,
        {"supplier": "A", "amount": Decimal("10"), "bid_count": 1.0},
        {"supplier": "B", "amount": Decimal("1"), "awarded_at": dt.datetime(2019, 1, 1)},
    )
    return first, second


def test_kpis_and_counts_stream_equal_batch_after_restart(spark, scratch):
    first, second = waves(spark)
    landing = os.path.join(scratch, "landing")
    deliver(first, landing, "a")
    for run, batch in (
        (live.run_kpis, metrics.kpis),
        (live.run_count_by_year, metrics.count_by_year),
    ):
        out, ckpt = os.path.join(scratch, run.__name__, "out"), os.path.join(scratch, run.__name__, "ckpt")
        run(spark, landing, out, ckpt, max_files_per_trigger=1)
    deliver(second, landing, "b")
    everything = filters.filtered(first.unionByName(second))
    for run, batch in (
        (live.run_kpis, metrics.kpis),
        (live.run_count_by_year, metrics.count_by_year),
    ):
        out, ckpt = os.path.join(scratch, run.__name__, "out"), os.path.join(scratch, run.__name__, "ckpt")
        got = sorted(tuple(r) for r in run(spark, landing, out, ckpt, max_files_per_trigger=1).collect())
        want = sorted(tuple(r) for r in batch(everything).collect())
        assert got == want
        again = sorted(tuple(r) for r in run(spark, landing, out, ckpt, max_files_per_trigger=1).collect())
        assert again == want


def test_kpis_stream_stores_one_row_per_batch(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    batches = [["A", "A", None], ["B", "A"], [None], ["B", "A", "C"]]
    for i, suppliers in enumerate(batches):
        rows = [{"supplier": s, "tender_id": f"{i}-{j}"} for j, s in enumerate(suppliers)]
        deliver(tenders(spark, *rows), landing, str(i))
        got = live.run_kpis(spark, landing, out, ckpt).first()
    stored = spark.read.parquet(out).orderBy("batch_id").collect()
    assert [(r["n_tenders"], r["n_suppliers"]) for r in stored] == [(3, 1), (2, 1), (1, 0), (3, 1)]
    assert (got["n_tenders"], got["n_suppliers"]) == (9, 3)


def test_single_bid_alerts_are_not_doubled(spark, scratch):
    first, second = waves(spark)
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "alerts-ckpt")
    deliver(first, landing, "a")
    live.run_single_bid_alerts(spark, landing, out, ckpt)
    deliver(second, landing, "b")
    live.run_single_bid_alerts(spark, landing, out, ckpt)
    got = live.run_single_bid_alerts(spark, landing, out, ckpt)
    want = alerts.single_bid_alert(filters.filtered(first.unionByName(second)))
    assert got.count() == want.count() == 2


def overdue_by_hand(records, until):
    """The first moment at which each tender was overdue, version by version."""
    found = {}
    for tender, received, status, closed in records:
        later = [r for t, r, _, _ in records if t == tender and received < r < until]
        if received >= until or closed is None or status not in ("Evaluacion", "En Proceso"):
            continue
        due = closed + dt.timedelta(days=90)
        if min(later, default=until) > due:
            found[tender] = min(max(received, due), found.get(tender, dt.datetime.max))
    return found


def test_overdue_alerts_need_no_further_record(spark, scratch):
    rng = random.Random(8)
    start, until = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 30)
    records = [
        (
            f"t{rng.randrange(40)}",
            start + dt.timedelta(days=rng.randrange(190), seconds=rng.randrange(2)),
            rng.choice(["Evaluacion", "En Proceso", "Adjudicado"]),
            rng.choice([None, start + dt.timedelta(days=rng.randrange(-200, 120))]),
        )
        for _ in range(120)
    ]
    # Due exactly at the end, one second before it, and a repeated record.
    edge = until - dt.timedelta(days=90)
    records += [("at", start, "Evaluacion", edge), ("before", start, "Evaluacion", edge - dt.timedelta(seconds=1))]
    records += records[:5]
    middle = dt.datetime(2026, 3, 15)
    landing, work = os.path.join(scratch, "overdue-landing"), os.path.join(scratch, "overdue")
    for name, now, part in (
        ("a", middle, [r for r in records if r[1] <= middle]),
        ("b", until, [r for r in records if r[1] > middle]),
    ):
        rows = [dict(zip(("tender_id", "received_at", "status", "closed_at"), r, strict=True)) for r in part]
        deliver(tenders(spark, *rows), landing, name)
        got = overdue.run_overdue_alerts(spark, landing, work, now, until).collect()
        assert len(got) == len({r["tender_id"] for r in got})
        assert {r["tender_id"]: r["overdue_since"] for r in got} == overdue_by_hand(
            [r for r in records if r[1] <= now], now
        )


def test_overdue_alerts_are_settled_without_python(spark):
    at = dt.datetime(2026, 1, 1)
    closed = {"status": "Evaluacion", "closed_at": at - dt.timedelta(days=100), "received_at": at}
    records = tenders(spark, {"tender_id": "a", **closed}, {"tender_id": "a", **closed}, {"tender_id": "b"})
    progress = overdue.settled(overdue.versions(records), at + dt.timedelta(days=1))
    assert [tuple(r) for r in progress.collect()] == [(overdue.RAISED, "a", None, at)]
    assert "EvalPython" not in plan_text(progress) and "InPandas" not in plan_text(progress)

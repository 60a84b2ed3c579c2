"""Facet filters, the amount range, NULL handling and the cascade."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from tests.helpers import tenders

from tenderlens.operators import filters, metrics
from tenderlens.selection import Selection


def ids(df):
    return sorted(r["tender_id"] for r in df.select("tender_id").collect())


def test_amount_range_includes_both_ends(spark):
    df = tenders(spark, *[{"amount": None if v is None else Decimal(v)} for v in ["9.99", "10", "20", "20.01", None]])
    got = filters.filter_amount(df, Decimal("10"), Decimal("20")).select("amount").collect()
    assert sorted(r[0] for r in got) == [Decimal("10.00"), Decimal("20.00")]
    assert filters.filter_amount(df, Decimal("20"), Decimal("10")).count() == 0
    assert filters.filter_amount(df, Decimal("10"), Decimal("10")).count() == 1


def test_default_selection_drops_nulls_in_each_filtered_column(spark):
    cols = ["awarded_at", "region", "department", "project_type", "status", "amount"]
    df = tenders(spark, {}, *[{c: None} for c in cols])
    assert filters.filtered(df).count() == 1
    assert Selection(keep_nulls=True).apply(df).count() == 7


def test_empty_list_keeps_nothing_and_unknown_values_match_nothing(spark):
    df = tenders(spark, {}, {"region": "Petén"})
    assert Selection(regions=()).apply(df).count() == 0
    assert Selection(years=()).apply(df).count() == 0
    assert Selection(regions=("Region IX",)).apply(df).count() == 0
    assert Selection(regions=("Petén", "Petén")).apply(df).count() == 1
    k = metrics.kpis(Selection(regions=()).apply(df)).first()
    assert (k["n_tenders"], k["total_amount"], k["avg_amount"], k["n_suppliers"]) == (0, Decimal("0.00"), None, 0)


def test_matching_is_exact(spark):
    df = tenders(spark, {"department": "Petén"}, {"department": "Peten"}, {"department": "PETÉN"}, {"department": "Petén "})
    assert filters.filter_departments(df, ["Petén"]).count() == 1


def test_year_filter_on_raw_dates_and_stored_year_agree(spark):
    years = [2019, 2020, 2022, 2024]
    rows = [{"awarded_at": dt.datetime(y, m, 1)} for y in range(2018, 2026) for m in (1, 12)] + [{"awarded_at": None}]
    df = tenders(spark, *rows)
    raw = ids(filters.filter_years(df, years))
    stored = ids(filters.filter_years(filters.with_award_year(df), years))
    assert raw == stored
    assert len(raw) == 2 * len(years)
    assert filters.filter_years(df, []).count() == 0


def test_filter_order_does_not_matter(spark):
    rows = []
    for i, (y, r, s, a) in enumerate(
        itertools.product([2023, 2024], ["Norte", "Central"], ["Adjudicado", "Finalizado"], ["5", "50"])
    ):
        rows.append({"awarded_at": dt.datetime(y, 5, 1), "region": r, "status": s, "amount": Decimal(a)})
    df = tenders(spark, *rows)
    steps = [
        lambda d: filters.filter_years(d, [2024]),
        lambda d: filters.filter_regions(d, ["Norte"]),
        lambda d: filters.filter_statuses(d, ["Adjudicado", "Finalizado"]),
        lambda d: filters.filter_amount(d, Decimal("10"), Decimal("100")),
    ]
    want = ids(
        Selection(
            years=[2024], regions=["Norte"], statuses=["Adjudicado", "Finalizado"],
            amount_min=Decimal("10"), amount_max=Decimal("100"),
        ).apply(df)
    )
    for order in itertools.permutations(steps):
        out = df
        for step in order:
            out = step(out)
        assert ids(out) == want
    assert len(want) == 2


def test_amount_bounds_finer_than_cents_and_the_last_year(spark):
    df = tenders(spark, {"amount": Decimal("10.00")}, {"amount": Decimal("10.01")})
    assert Selection(amount_min=Decimal("10.001"), amount_max=Decimal("20")).apply(df).count() == 1
    assert filters.filter_amount(df, "10", "10.009").count() == 1
    assert Selection(years=[2024, 9999]).apply(df).count() == 2

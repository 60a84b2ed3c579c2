"""Properties on random small inputs, checked against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tenderlens.selection import Selection
from tests.helpers import tenders

YEARS = [2019, 2020, 2024]
REGIONS = ["Norte", "Petén", "norte", None]
DEPTS = ["Petén", "Peten", "Guatemala ", None]
TYPES = ["Escuelas", "Puentes", None]
STATUSES = ["Adjudicado", "Evaluacion", "Evaluación", None]
SUPPLIERS = ["A", "A ", "a", None]

row = st.fixed_dictionaries(
    {
        "awarded_at": st.sampled_from([dt.datetime(y, 6, 1) for y in YEARS] + [None]),
        "region": st.sampled_from(REGIONS),
        "department": st.sampled_from(DEPTS),
        "project_type": st.sampled_from(TYPES),
        "status": st.sampled_from(STATUSES),
        "amount": st.sampled_from([Decimal("0"), Decimal("-5.50"), Decimal("10"), Decimal("1000000"), None]),
        "supplier": st.sampled_from(SUPPLIERS),
    }
)


def choice(values):
    return st.one_of(st.none(), st.lists(st.sampled_from([v for v in values if v is not None] + ["zzz"]), max_size=3))


selection = st.builds(
    Selection,
    years=st.one_of(st.none(), st.lists(st.sampled_from(YEARS + [2030]), max_size=3)),
    regions=choice(REGIONS),
    departments=choice(DEPTS),
    project_types=choice(TYPES),
    statuses=choice(STATUSES),
    amount_min=st.sampled_from([None, Decimal("0"), Decimal("10")]),
    amount_max=st.sampled_from([None, Decimal("10"), Decimal("5")]),
)

FACET_KEYS = [("year", "year"), ("region", "region"), ("department", "department"),
              ("project_type", "project_type"), ("status", "status")]


def value_of(r, facet):
    if facet == "year":
        return None if r["awarded_at"] is None else r["awarded_at"].year
    return r[facet]


def passes_facet(r, sel, facet):
    v = value_of(r, facet)
    chosen = sel.choice(facet)
    if chosen is None:
        return v is not None
    return v is not None and v in chosen


def passes_amount(r, sel):
    a = r["amount"]
    return a is not None and (sel.amount_min is None or a >= sel.amount_min) and (
        sel.amount_max is None or a <= sel.amount_max
    )


TEXT = st.text(alphabet="aAeéÉnN (.)[+?%", min_size=0, max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(descriptions=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=8), pattern=TEXT)
def test_literal_search_matches_case_insensitive_substring(spark, descriptions, pattern):
    from tenderlens.operators import filters

    df = tenders(spark, *[{"description": d, "tender_id": f"9{i:07d}"} for i, d in enumerate(descriptions)])
    got = sorted(r["tender_id"] for r in filters.search(df, pattern, regex=False).collect())
    if not pattern:
        want = sorted(r["tender_id"] for r in df.collect())
    else:
        want = sorted(
            f"9{i:07d}"
            for i, d in enumerate(descriptions)
            if (d is not None and pattern.lower() in d.lower()) or pattern.lower() in f"9{i:07d}"
        )
    assert got == want

"""Physical plan shape: pushdown, pruning, broadcast size checks, top-k and no Python."""

from __future__ import annotations

import os

from tenderlens.operators import filters, metrics
from tenderlens.plans import indicators, maps, saved_views
from tenderlens.selection import Selection
from tenderlens.sources.tables import read_tender_records
from tests.helpers import plan_text


def test_default_filters_reach_the_parquet_scan(spark, tables_dir):
    plan = plan_text(indicators.kpis(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(awarded_at), IsNotNull(region), IsNotNull(department)" in plan
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "description" not in read and "entity" not in read


def test_year_filter_becomes_a_date_range_on_raw_records(spark, tables_dir):
    df = filters.filter_years(read_tender_records(spark, tables_dir), [2021, 2022, 2024])
    plan = plan_text(df)
    assert "GreaterThanOrEqual(awarded_at" in plan and "LessThan(awarded_at" in plan


def test_top_k_does_not_sort_globally(spark, tables_dir):
    plan = plan_text(indicators.top_suppliers(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan


def test_aggregations_are_partial_before_the_shuffle(spark, tables_dir):
    plan = plan_text(metrics.amount_by_region(filters.filtered(read_tender_records(spark, tables_dir))))
    assert "partial_sum" in plan


def test_gazetteer_and_views_are_broadcast(spark, tables_dir):
    assert "BroadcastHashJoin" in plan_text(maps.locate(spark, tables_dir))
    plan = plan_text(saved_views.selection_kpis(spark, tables_dir))
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan


def test_no_python_in_any_job(spark, tables_dir):
    for job in (indicators.kpis, indicators.facet_options, maps.marker_records, saved_views.selection_alert_counts):
        plan = plan_text(job(spark, tables_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_selection_predicate_is_one_filter(spark, tables_dir):
    sel = Selection(years=[2024], regions=["Norte"], statuses=["Adjudicado"], amount_min=1, amount_max=10**7)
    plan = plan_text(sel.apply(read_tender_records(spark, tables_dir)))
    assert plan.count("Filter (") == 1

"""The whole dashboard for one selection: wiring of filtered, located and searched views."""

from __future__ import annotations

import datetime as dt
from tenderlens.plans import common
from tenderlens.plans.dashboard import report
from tenderlens.selection import Selection
from tenderlens.sources.tables import read_gazetteer, read_tender_records
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_tables_without_rows_are_counted(spark, tables_dir, scratch):
    tenders, gazetteer = read_tender_records(spark, tables_dir), read_gazetteer(spark, tables_dir)
    dash = report(tenders, gazetteer, Selection(regions=[]), common.EXAMPLE_AS_OF)
    sizes = {r["output"]: r["n_rows"] for r in dash.deliver(scratch).collect()}
    assert sizes["kpis"] == 1 and sizes["detail_table"] == sizes["count_by_year"] == 0

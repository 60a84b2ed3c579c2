"""The whole dashboard for one selection, each output fed by the right view.

The wiring follows the page: the stored tenders feed the load report,
facet lists, slider range and filter summary; the *filtered* view feeds
the indicators and charts; the *located* view (filtered plus department
points) feeds the maps; and the *searched* view (filtered plus the text
search) feeds the detail table, alerts, export and closing summary. The
search therefore never changes the indicators above it.

About twenty outputs share the filtered view, so it is stored once as Parquet
in the shared folder: an indicator then reads only its own columns, long texts
are read only where they are shown, and a lost executor loses nothing. So is the
searched view, whose pattern thus runs once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tenderlens.operators import alerts, detail, facets, filters, geo, metrics
from tenderlens.schema import TENDER_COLUMNS
from tenderlens.selection import Selection
from tenderlens.session import spread_if_coarse, stored
from tenderlens.sources import sinks


@dataclass
class Dashboard:
    """All outputs of one dashboard run, as lazy DataFrames."""

    outputs: dict[str, DataFrame]
    export_path: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.outputs[name]

    def deliver(self, out_dir: str) -> DataFrame:
        """Write every output to ``out_dir/<output>`` as Parquet; gives (output, n_rows), counted while writing."""
        sizes = []
        for name, df in self.outputs.items():
            written = Observation(name)
            df.observe(written, F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{out_dir.rstrip('/')}/{name}")
            sizes.append((name, written.get["n_rows"]))
        return df.sparkSession.createDataFrame(sizes, "output string, n_rows bigint")


def report(
    tenders: DataFrame,
    gazetteer: DataFrame,
    selection: Selection,
    as_of: dt.datetime,
    export_dir: str | None = None,
    fold_accents: bool = False,
    top_k: int = 10,
) -> Dashboard:
    """Build every output of the dashboard for ``selection`` at reference time ``as_of``.

    With ``export_dir`` the searched rows are also written as the CSV export.
    """
    if selection.search:
        filters.validate_search(tenders.sparkSession, selection.search)
    filtered = stored(spread_if_coarse(filters.apply_filters(tenders, selection)), "dashboard-filtered")
    located_all = geo.locate(filtered, gazetteer, fold_accents=fold_accents)
    located = filters.drop_unlocated(located_all)
    searched = filtered
    if selection.search:
        searched = stored(filters.search(filtered, selection.search), "dashboard-searched")

    out: dict[str, DataFrame] = {
        "load_report": metrics.load_report(tenders),
        "facet_options": facets.facet_options(tenders, selection),
        "amount_bounds": facets.amount_bounds(tenders, selection),
        "selection_summary": facets.selection_summary(tenders, selection),
        "kpis": metrics.kpis(filtered),
        "count_by_year": metrics.count_by_year(filtered),
        "top_project_types": metrics.top_project_types(filtered, top_k),
        "amount_by_region": metrics.amount_by_region(filtered),
        "top_suppliers": metrics.top_suppliers(filtered, top_k),
        "status_distribution": metrics.status_distribution(filtered),
        "bids_vs_amount": metrics.bids_vs_amount(filtered),
        "map_center": geo.map_center(located),
        "marker_records": geo.marker_records(located),
        "mapping_coverage": geo.mapping_coverage(located_all),
        "marker_counts": geo.marker_counts(located),
        "heat_points": geo.heat_points(located),
        "top_departments": geo.top_departments(located, top_k),
        "department_bubbles": geo.department_bubbles(located, gazetteer, fold_accents=fold_accents),
        "amount_by_department": geo.amount_by_department(located),
        "detail_table": detail.detail_table(searched),
        "single_bid_alert": alerts.single_bid_alert(searched),
        "stale_pending_alert": alerts.stale_pending_alert(searched, as_of),
        "alert_counts": alerts.alert_counts(searched, as_of),
        "overall_summary": metrics.overall_summary(searched),
        "export_filtered_tenders": filters.with_award_year(searched).select(*TENDER_COLUMNS, "award_year"),
    }
    path = sinks.export_csv(searched, export_dir, as_of) if export_dir else None
    return Dashboard(out, path)


@dataclass
class SearchOutcome:
    """Result of the search-and-alert step: summary, alert rows and export folder."""

    summary: DataFrame
    single_bid: DataFrame
    stale_pending: DataFrame
    export_path: str


def search_alerts_export(
    filtered: DataFrame,
    pattern: str | None,
    as_of: dt.datetime,
    export_dir: str,
    days: int = alerts.STALE_DAYS,
) -> SearchOutcome:
    """Search the filtered tenders, raise both alerts, export and summarize.

    The summary holds the closing indicators and both alert sizes in one row.
    """
    if pattern:
        filters.validate_search(filtered.sparkSession, pattern)
    path = sinks.export_csv(filters.search(filtered, pattern), export_dir, as_of)
    # The export holds every value as it was, so the pattern runs over the tenders once.
    searched = sinks.read_export(filtered.sparkSession, path)
    summary = searched.agg(
        *metrics.kpi_columns(),
        F.count_distinct("department").alias("n_departments"),
        F.count_distinct("region").alias("n_regions"),
        F.count_if(alerts.single_bid_predicate()).alias("n_single_bid"),
        F.count_if(alerts.stale_pending_predicate(as_of, days)).alias("n_stale_pending"),
    )
    return SearchOutcome(
        summary=summary,
        single_bid=alerts.single_bid_alert(searched),
        stale_pending=alerts.stale_pending_alert(searched, as_of, days),
        export_path=path,
    )

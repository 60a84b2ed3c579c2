"""Operators that look across a tender's, a firm's or a buyer's records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.cleaning import strip_outer_space
from tenderlens.operators.alerts import single_bid_predicate, stale_pending_predicate
from tenderlens.operators.filters import with_award_year
from tenderlens.operators.geo import ACCENTED, PLAIN
from tenderlens.operators.metrics import total_amount
from tenderlens.schema import TOTAL_TYPE
from tenderlens.session import checked_broadcast

FACET_COLUMNS = ("award_year", "region", "department", "project_type", "status")
SINGLE_BID, STALE_PENDING, OUTLIER, SPLIT = "single bid", "pending too long", "unusual amount", "split purchase"
PROCEDURE_DATES = ("published_at", "submission_at", "closed_at", "awarded_at")
MAIN_STATUSES = ("Adjudicado", "Evaluacion", "En Proceso", "Finalizado")


def status_history(records: DataFrame) -> DataFrame:
    """The periods in which each tender held a status, in order of receipt.

    Repeated records are counted before the shuffle and change only ``n_records``.
    """
    seen = records.where("status is not null").groupBy("tender_id", "received_at", "status").agg(F.count("*").alias("n"))
    order = Window.partitionBy("tender_id").orderBy("received_at", "status")
    changed = F.coalesce(F.lag("status").over(order) != F.col("status"), F.lit(True)).cast("int")
    numbered = seen.withColumn("changed", changed).withColumn("period", F.sum("changed").over(order).cast("int"))
    periods = numbered.groupBy("tender_id", "period", "status").agg(
        F.min("received_at").alias("valid_from"), F.sum("n").alias("n_records")
    )
    following = F.lead("valid_from").over(Window.partitionBy("tender_id").orderBy("period"))
    return periods.select("tender_id", "period", "status", "valid_from", following.alias("valid_to"), "n_records")


def firm_name(supplier: Column) -> Column:
    """A supplier text without commas, with single spaces and in upper case."""
    spaced = F.regexp_replace(F.replace(supplier, F.lit(","), F.lit("")), r"(?U)\s+", " ")
    return F.upper(F.trim(spaced))


def supplier_spelling_groups(filtered: DataFrame) -> DataFrame:
    """Every supplier text with its firm, its own totals and the firm's."""
    texts = filtered.where("supplier is not null").groupBy("supplier").agg(
        F.count("*").alias("n_tenders"), F.sum("amount").cast(TOTAL_TYPE).alias("total_amount")
    )
    firm = Window.partitionBy("firm")
    return texts.withColumn("firm", firm_name(F.col("supplier"))).select(
        "firm",
        "supplier",
        "n_tenders",
        "total_amount",
        F.count("*").over(firm).alias("n_variants"),
        F.sum("total_amount").over(firm).cast(TOTAL_TYPE).alias("firm_total"),
    )


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Twice the exact median of the decimal ``value`` for every combination of ``keys``.

    Equal values are counted first. Coarse bins of values then show where the
    middle lies, and only the values of those bins are put in order, so a
    common combination is never sorted whole in one task.
    """
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("n"))
    size = F.floor(F.log10(F.col(value).cast("double")) * 100)
    counts = counts.withColumn("bin", F.when(F.col(value) > 0, size).otherwise(F.lit(-(1 << 30))).cast("long"))
    before = Window.partitionBy(*keys).orderBy("bin")
    bins = counts.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))
    bins = bins.select(
        *keys,
        "bin",
        (F.sum("n").over(before) - F.col("n")).alias("below"),
        F.sum("n").over(before).alias("upto"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("total"),
    )
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = bins.where((F.col("upto") >= low) & (F.col("below") < high)).drop("upto")
    inside = Window.partitionBy(*keys, "bin").orderBy(value)
    placed = counts.join(middle, [*keys, "bin"]).withColumn("upto", F.col("below") + F.sum("n").over(inside))
    holds = [F.when((F.col("upto") >= at) & (F.col("upto") - F.col("n") < at), F.col(value)) for at in (low, high)]
    return placed.groupBy(*keys).agg((F.max(holds[0]) + F.max(holds[1])).alias("twice_median"))


def amount_outliers(filtered: DataFrame, factor: float = 10) -> DataFrame:
    """Tenders whose amount is above ``factor`` times the median of their project type."""
    medians = exact_medians(filtered, ["project_type"], "amount").where("twice_median > 0")
    far = 2 * F.col("amount") > F.lit(Decimal(str(factor))) * F.col("twice_median")
    median = (F.col("twice_median").cast("double") / 2).alias("median_amount")
    return filtered.join(medians, "project_type").where(far).select(
        "tender_id", "received_at", "project_type", "supplier", "amount", median
    )


def split_purchases(filtered: DataFrame, gap_days: int = 30, min_tenders: int = 3) -> DataFrame:
    """Runs of awards by one buying unit to one supplier, each within ``gap_days`` of the one before."""
    party = ["entity", "buying_unit", "supplier"]
    awards = filtered.dropna(subset=party).select("tender_id", "awarded_at", "amount", *party).distinct()
    order = Window.partitionBy(*party).orderBy("awarded_at")
    late = F.col("awarded_at") > F.lag("awarded_at").over(order) + F.make_dt_interval(F.lit(gap_days))
    runs = awards.withColumn("late", F.coalesce(late, F.lit(False)).cast("int")).withColumn("run", F.sum("late").over(order))
    return (
        runs.groupBy(*party, "run")
        .agg(
            F.min("awarded_at").alias("first_awarded_at"),
            F.max("awarded_at").alias("last_awarded_at"),
            F.count_distinct("tender_id").alias("n_tenders"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        )
        .where(F.col("n_tenders") >= min_tenders)
        .drop("run")
    )


def warning_signs(filtered: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The tenders with at least one warning sign, each with the list of its ``signs``.

    Signs are those of the single alerts: a single bid, pending for too long, an
    amount far above the usual, part of a split purchase. Repeated records keep their signs.
    """
    unusual = amount_outliers(filtered).groupBy("project_type").agg(F.min("amount").alias("unusual_from"))
    party = ["entity", "buying_unit", "supplier"]
    runs = split_purchases(filtered).select(*party, "first_awarded_at", "last_awarded_at")
    # The runs of one party lie apart, so a tender is in one of them at most.
    within = F.col("awarded_at").between(F.col("first_awarded_at"), F.col("last_awarded_at"))
    judged = filtered.alias("t").join(checked_broadcast(unusual, what="project types"), "project_type", "left")
    same = [F.col(f"t.{c}") == F.col(f"r.{c}") for c in party]
    judged = judged.join(runs.alias("r"), [*same, within], "left")
    signs = {
        SINGLE_BID: single_bid_predicate(),
        STALE_PENDING: stale_pending_predicate(as_of),
        OUTLIER: F.col("amount") >= F.col("unusual_from"),
        SPLIT: F.col("first_awarded_at").isNotNull(),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in signs.items()]))
    return judged.select(*[F.col(f"t.{c}") for c in filtered.columns], found.alias("signs")).where(F.size("signs") > 0)


def red_flag_report(filtered: DataFrame, flagged: DataFrame) -> DataFrame:
    """Warning signs of every buying unit, zeros included; ``flagged`` comes from ``warning_signs``.

    Tenders without entity or buying unit belong to no unit.
    """
    unit = ["entity", "buying_unit"]
    by_supplier = filtered.dropna(subset=unit).groupBy(*unit, "supplier").agg(
        F.count("*").alias("n"), F.sum("amount").alias("total")
    )
    totals = by_supplier.groupBy(*unit).agg(
        F.sum("n").alias("n_tenders"),
        total_amount("total").alias("total_amount"),
        F.coalesce(F.max(F.when(F.col("supplier").isNotNull(), F.col("n"))), F.lit(0)).alias("n_top_supplier"),
    )
    counted = {"n_single_bid": SINGLE_BID, "n_stale_pending": STALE_PENDING, "n_outliers": OUTLIER}
    signs = flagged.groupBy(*unit).agg(
        *[F.count_if(F.array_contains("signs", sign)).alias(name) for name, sign in counted.items()],
        F.count("*").alias("n_flagged"),
    )
    runs = split_purchases(filtered).groupBy(*unit).agg(F.count("*").alias("n_split_runs"))
    joined = totals.join(signs, unit, "left").join(runs, unit, "left")
    found = [F.coalesce(c, F.lit(0)).alias(c) for c in (*counted, "n_split_runs", "n_flagged")]
    return joined.select(*unit, "n_tenders", "total_amount", *found, "n_top_supplier")


def out_of_order() -> Column:
    """True for a record with a date earlier than one of a step that comes before; missing dates are skipped."""
    pairs = [(F.col(a), F.col(b)) for i, a in enumerate(PROCEDURE_DATES) for b in PROCEDURE_DATES[i + 1 :]]
    return reduce(Column.__or__, [F.coalesce(later < earlier, F.lit(False)) for earlier, later in pairs])


def procedure_durations(records: DataFrame) -> DataFrame:
    """Median days from publication to each later step, per procurement method and entity.

    Records whose dates are out of order are counted but not timed. Records
    without method or entity belong to no group.
    """
    group = ["method", "entity"]
    judged = records.dropna(subset=group).select(*group, *PROCEDURE_DATES, out_of_order().alias("disordered"))
    counts = judged.groupBy(*group).agg(
        F.count("*").alias("n_records"), F.count_if("disordered").alias("n_out_of_order")
    )
    published = F.col(PROCEDURE_DATES[0])
    names = dict(zip(("submission_days", "closing_days", "award_days"), PROCEDURE_DATES[1:], strict=True))
    timed = [
        F.struct(
            F.lit(name).alias("step"),
            (F.col(date) - published).cast("interval second").cast("decimal(18,6)").alias("seconds"),
        )
        for name, date in names.items()
    ]
    steps = judged.where(~F.col("disordered")).select(*group, F.inline(F.array(*timed))).dropna(subset=["seconds"])
    medians = exact_medians(steps, [*group, "step"], "seconds")
    days = F.col("twice_median").cast("double") / (2 * 86_400)
    wide = medians.groupBy(*group).agg(*[F.max(F.when(F.col("step") == name, days)).alias(name) for name in names])
    return counts.join(wide, group, "left")


def indicators_as_known(filtered: DataFrame) -> DataFrame:
    """Each award year's indicators at the end of every month, from the records received by then.

    Months run from a year's first receipt to the last receipt of any year,
    months without arrivals included. A supplier counts from the month in which
    the year's first record with its name came. Records without a time of receipt are left out.
    """
    month = F.trunc("received_at", "month").alias("month")
    dated = with_award_year(filtered).where(F.col("received_at").isNotNull())
    seen = dated.groupBy("award_year", "supplier", month).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    arrived = seen.groupBy("award_year", "month").agg(F.sum("n").alias("n_new"), F.sum("total").alias("added"))
    first = seen.where(F.col("supplier").isNotNull()).groupBy("award_year", "supplier").agg(F.min("month").alias("month"))
    new_suppliers = first.groupBy("award_year", "month").agg(F.count("*").alias("new_suppliers"))
    last = arrived.agg(F.max("month")).scalar()
    months = F.sequence(F.min("month"), F.first(last), F.expr("interval 1 month"))
    calendar = arrived.groupBy("award_year").agg(months.alias("months")).select(
        "award_year", F.explode("months").alias("month")
    )
    key = ["award_year", "month"]
    by_then = Window.partitionBy("award_year").orderBy("month")
    return calendar.join(arrived, key, "left").join(new_suppliers, key, "left").select(
        *key,
        F.sum("n_new").over(by_then).alias("n_tenders"),
        F.sum("added").over(by_then).cast(TOTAL_TYPE).alias("total_amount"),
        F.coalesce(F.sum("new_suppliers").over(by_then), F.lit(0)).cast("long").alias("n_suppliers"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
    )


def cascade_rollup(filtered: DataFrame) -> DataFrame:
    """Indicators of all tenders and of every combination of the first one to five facets.

    The tenders are summed by facets and supplier. Each level sums those rows
    of the level below further, so the rows become fewer from level to level and
    a supplier stands once in each combination. Level 0 has its row also without tenders.
    """
    sums = with_award_year(filtered).select(
        *FACET_COLUMNS, "supplier", F.lit(1).alias("n"), F.col("amount").alias("total"),
        F.col("amount").alias("low"), F.col("amount").alias("high"),
    )
    added = [
        F.sum("n").alias("n"), F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.min("low").alias("low"), F.max("high").alias("high"),
    ]
    figures = [
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tenders"),
        total_amount("total").alias("total_amount"),
        F.min("low").alias("min_amount"),
        F.max("high").alias("max_amount"),
        F.count("supplier").alias("n_suppliers"),
    ]
    levels = []
    for level in range(len(FACET_COLUMNS), -1, -1):
        kept = FACET_COLUMNS[:level]
        sums = sums.groupBy(*kept, "supplier").agg(*added)
        levels.append(sums.groupBy(*kept).agg(F.lit(level).alias("level"), *figures))
    table = levels[0]
    for upper in levels[1:]:
        table = table.unionByName(upper, allowMissingColumns=True)
    names = ("n_tenders", "total_amount", "min_amount", "max_amount", "n_suppliers")
    return table.select("level", *FACET_COLUMNS, *names)


def folded(text: Column) -> Column:
    """A text without outer white space, case and acute accents, for matching spellings."""
    return F.lower(F.translate(strip_outer_space(text), ACCENTED, PLAIN))


def impossible_reasons(df: DataFrame) -> DataFrame:
    """``df`` with ``reasons``, the list of what makes a record impossible; empty for a sound one."""
    rules = {
        "negative amount": F.col("amount") < 0,
        "negative bid count": F.col("bid_count") < 0,
        "awarded before publication": F.col("awarded_at") < F.col("published_at"),
    }
    return df.withColumn("reasons", F.array_compact(F.array(*[F.when(bad, F.lit(why)) for why, bad in rules.items()])))


def conform_spellings(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``df`` with the gazetteer's spelling of departments and one spelling of the main statuses."""
    names = gazetteer.groupBy(folded(F.col("department")).alias("_key")).agg(F.min("department").alias("_name"))
    status = F.col("status")
    for name in MAIN_STATUSES:
        status = F.when(folded(F.col("status")) == folded(F.lit(name)), F.lit(name)).otherwise(status)
    joined = df.join(checked_broadcast(names, what="gazetteer"), folded(F.col("department")) == F.col("_key"), "left")
    changed = {"department": F.coalesce("_name", "department"), "status": status}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in df.columns])


def without_repeats(records: DataFrame) -> DataFrame:
    """``records`` with equal rows once.

    They are dealt out by tender and receipt first; otherwise each task would hold
    all rows of the files it reads to look for repeats.
    """
    return records.repartition("tender_id", "received_at").distinct()

"""The detail table of searched tenders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenderlens.functions.formats import format_bids, format_money
from tenderlens.schema import DETAIL_COLUMNS


def detail_table(df: DataFrame, with_text: bool = False) -> DataFrame:
    """Whichever of the eleven detail columns exist, in display order.

    With ``with_text`` the amount and bid count are also given as display
    text, in extra columns, leaving the values themselves unchanged.
    """
    present = [c for c in DETAIL_COLUMNS if c in df.columns]
    out = df.select(*present)
    if with_text:
        if "amount" in present:
            out = out.withColumn("amount_text", format_money("amount"))
        if "bid_count" in present:
            out = out.withColumn("bids_text", format_bids("bid_count"))
    return out

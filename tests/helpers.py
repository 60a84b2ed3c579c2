"""Builders of small tender frames for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tenderlens.schema import RECORD_COLUMNS, RECORD_DDL

# A made-up tender record for the tests.
BASE = {
    "tender_id": "10000001",
    "description": "CONSTRUCCION DE ESCUELA",
    "region": "Norte",
    "department": "Alta Verapaz",
    "municipality": "Coban",
    "village": None,
    "project_type": "Escuelas",
    "specialty": "Obra Civil",
    "entity": "MUNICIPALIDAD",
    "buying_unit": "UDAF",
    "method": "Licitacion Publica",
    "published_at": dt.datetime(2024, 1, 5),
    "submission_at": dt.datetime(2024, 2, 5),
    "closed_at": dt.datetime(2024, 2, 6),
    "awarded_at": dt.datetime(2024, 3, 1),
    "amount": Decimal("1000.00"),
    "supplier": "CONSTRUCTORA A",
    "bid_count": 2.0,
    "status": "Adjudicado",
    "bid_bond": 1.0,
    "performance_bond": 10.0,
    "received_at": dt.datetime(2024, 3, 2),
    "source_file": "exports/test.csv",
}


def tenders(spark: SparkSession, *rows: dict) -> DataFrame:
    """A tender-record frame: each row is BASE updated with the given values."""
    full = []
    for i, r in enumerate(rows):
        d = dict(BASE, tender_id=str(10000001 + i))
        d.update(r)
        full.append(tuple(d[c] for c in RECORD_COLUMNS))
    return spark.createDataFrame(full, RECORD_DDL)


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()

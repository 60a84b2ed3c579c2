"""Column names, types and fixed vocabularies of the tender data model."""

from __future__ import annotations

# Engine column names, in the order of the portal's CSV export.
TENDER_COLUMNS: tuple[str, ...] = (
    "tender_id",
    "description",
    "region",
    "department",
    "municipality",
    "village",
    "project_type",
    "specialty",
    "entity",
    "buying_unit",
    "method",
    "published_at",
    "submission_at",
    "closed_at",
    "awarded_at",
    "amount",
    "supplier",
    "bid_count",
    "status",
    "bid_bond",
    "performance_bond",
)

# Header names of the portal's CSV export, in export order; each maps to the
# engine name at the same position in TENDER_COLUMNS.
SOURCE_COLUMNS: tuple[str, ...] = (
    "nog",
    "descripcion",
    "region",
    "departamento",
    "municipio",
    "aldea",
    "tipo_proyecto",
    "especialidad",
    "entidad",
    "unidad_compradora",
    "modalidad",
    "fecha_publicacion",
    "fecha_presentacion",
    "fecha_cierre",
    "fecha_adjudicacion",
    "monto_adjudicado",
    "proveedor_ganador",
    "numero_ofertas",
    "estatus",
    "fianza_sostenimiento",
    "fianza_cumplimiento",
)

SOURCE_TO_ENGINE: dict[str, str] = dict(zip(SOURCE_COLUMNS, TENDER_COLUMNS))
ENGINE_TO_SOURCE: dict[str, str] = dict(zip(TENDER_COLUMNS, SOURCE_COLUMNS))

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Spark SQL type of every engine column.
COLUMN_TYPES: dict[str, str] = {
    **{name: "string" for name in TENDER_COLUMNS},
    "published_at": "timestamp_ntz",
    "submission_at": "timestamp_ntz",
    "closed_at": "timestamp_ntz",
    "awarded_at": "timestamp_ntz",
    "amount": AMOUNT_TYPE,
    "bid_count": "double",
    "bid_bond": "double",
    "performance_bond": "double",
}

NUMBER_COLUMNS: tuple[str, ...] = ("amount", "bid_count", "bid_bond", "performance_bond")
TIMESTAMP_COLUMNS: tuple[str, ...] = ("published_at", "submission_at", "closed_at", "awarded_at")

# Feed bookkeeping columns carried by the stored record table.
FEED_COLUMNS: tuple[str, ...] = ("received_at", "source_file")
RECORD_COLUMNS: tuple[str, ...] = TENDER_COLUMNS + FEED_COLUMNS

TENDER_DDL = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in TENDER_COLUMNS)
RECORD_DDL = TENDER_DDL + ", received_at timestamp_ntz, source_file string"
TYPED_TENDER_DDL = TENDER_DDL + ", award_year int"

# Missing-value tokens of the CSV exports: pandas' default NA strings.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The columns of the dashboard's detail table, in display order.
DETAIL_COLUMNS: tuple[str, ...] = (
    "tender_id",
    "description",
    "region",
    "department",
    "municipality",
    "project_type",
    "status",
    "amount",
    "supplier",
    "bid_count",
    "awarded_at",
)

# The five list facets in cascade order: (facet label, column).
FACETS: tuple[tuple[str, str], ...] = (
    ("year", "award_year"),
    ("region", "region"),
    ("department", "department"),
    ("project_type", "project_type"),
    ("status", "status"),
)

# Statuses that count as still pending for the stale-pending alert.
PENDING_STATUSES: tuple[str, ...] = ("Evaluacion", "En Proceso")

# Marker colour per status; any other status is DEFAULT_STATUS_COLOR.
STATUS_COLORS: tuple[tuple[str, str], ...] = (
    ("Adjudicado", "green"),
    ("Evaluacion", "orange"),
    ("En Proceso", "blue"),
    ("Finalizado", "purple"),
)
DEFAULT_STATUS_COLOR = "gray"

# Map point for a department the gazetteer does not know (lat, lon).
FALLBACK_POINT: tuple[float, float] = (15.5, -90.25)

# Amount slider range offered when no amount is present.
DEFAULT_AMOUNT_RANGE: tuple[int, int] = (0, 10_000_000)

# Export files are named this prefix plus the run date as yyyyMMdd.
EXPORT_PREFIX = "licitaciones_"

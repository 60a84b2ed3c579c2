"""Column expressions: cleaning, parsing, dates and display formats.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation with no Python
in the data path.
"""

from tenderlens.functions.cleaning import (
    award_year,
    normalize_header,
    null_if_missing,
    parse_amount,
    parse_number,
    parse_timestamp,
    timestamp_literal,
)
from tenderlens.functions.formats import (
    format_bids,
    bubble_radius,
    format_date,
    excerpt,
    file_stamp,
    footer_stamp,
    heat_weight,
    format_money,
    run_stamps,
    status_color,
)

__all__ = [
    "award_year",
    "format_bids",
    "bubble_radius",
    "format_date",
    "excerpt",
    "file_stamp",
    "footer_stamp",
    "heat_weight",
    "format_money",
    "normalize_header",
    "null_if_missing",
    "parse_amount",
    "parse_number",
    "parse_timestamp",
    "run_stamps",
    "status_color",
    "timestamp_literal",
]

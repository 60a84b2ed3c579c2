"""Public-tender analytics on Spark.

The package turns public-procurement tender records into the numbers and
tables behind a tender dashboard: cascading facet filters, headline
indicators, rankings, map layers, text search, alerts and CSV exports.
Every result is a lazy Spark DataFrame built from built-in expressions, so
the same code serves a sample file or a cluster-sized table.

Layout:

* ``schema``      column names, types and the fixed vocabularies
* ``selection``   the dashboard selection and its filter predicates
* ``functions``   column expressions: cleaning, parsing and display formats
* ``sources``     table readers, the CSV export reader and the sinks
* ``operators``   DataFrame-to-DataFrame building blocks
* ``plans``       end-to-end jobs that read the stored tables
* ``streaming``   Structured Streaming versions of the live indicators
"""

__version__ = "0.1.0"

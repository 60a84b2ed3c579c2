"""URL filtering: published host and path rules first, mined token rules for the rest.

Published rules decide the URLs they fit. Those URLs, with their verdicts, are
the labelled examples from which FP-growth mines combinations of URL tokens
that go with a verdict. The combinations that pass the confidence and support
limits are looked up through an inverted index from token to rule, once for
each distinct set of indexed tokens, not once per URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.common import read_table, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


PUBLISHED_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (size, rule, verdict); null if none does."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host) + len(r.path)).alias("size"),
                F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: scheme, host suffixes, path words and file endings, query keys."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    suffixes = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, n), "."))
    )
    subdomain = F.array(F.concat(F.lit("first:"), F.element_at(labels, 1)))
    words = F.transform(
        F.regexp_extract_all(path, F.lit(r"/([^/.]*[^/.0-9][^/.]*)(?=[/.]|$)"), 1), lambda w: F.concat(F.lit("path:"), w)
    )
    ending = F.transform(F.regexp_extract_all(path, F.lit(r"\.(\w+)$"), 1), lambda w: F.concat(F.lit("file:"), w))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda w: F.concat(F.lit("key:"), w))
    return F.array_distinct(F.concat(suffixes, subdomain, words, ending, keys))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations (``tokens``, ``verdict``, ``confidence``, ``support``) that go with a verdict.

    ``labelled`` has ``tokens`` and ``verdict``. A combination is dropped when
    a part of it already predicts the same verdict with at least its confidence.
    """
    items = labelled.select(
        F.concat("tokens", F.array(F.concat(F.lit("verdict:"), F.col("verdict")))).alias("items")
    )
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    rules = found.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len("verdict:") + 1, 1000).alias("verdict"),
        "confidence",
        "support",
    )
    rules = stored(rules.withColumn("rule_id", F.xxhash64("tokens", "verdict")), "url-rules")
    part = rules.select(
        F.col("tokens").alias("_part"), F.col("verdict").alias("_verdict"), F.col("confidence").alias("_confidence"),
        F.col("tokens")[0].alias("_first"),
    )
    whole = rules.select("*", F.explode("tokens").alias("_first"))
    implied = whole.join(part, "_first").where(
        (F.col("_verdict") == F.col("verdict"))
        & (F.col("_confidence") >= F.col("confidence"))
        & (F.size("_part") < F.size("tokens"))
        & (F.size(F.array_except("_part", "tokens")) == 0)
    )
    return rules.join(implied.select("rule_id").distinct(), "rule_id", "left_anti")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = PUBLISHED_RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    min_support: float = 0.02,
    min_confidence: float = 0.7,
    default: str = "allow",
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, published ``rule`` or null, and ``verdict``.

    The longest published rule wins. Where none fits, the mined combination
    with the highest confidence (then support, then size) decides, and where no
    combination fits, ``default``. A null URL or one without ``://`` has an empty host and
    path. Without labelled pages nothing is mined. Repeated rows are judged
    alike; other columns are not read. The columns ``mined_tokens`` and
    ``confidence`` say which combination decided.
    """
    base = pages.select(F.col(id_col).alias("_id"), F.coalesce(F.col(url_col), F.lit("")).alias("_url"))
    base = base.select("*", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
    base = base.select(
        "*",
        fitting_rule(F.col("host"), F.col("path"), rules).alias("_fit"),
        url_tokens(F.col("_url"), F.col("host"), F.col("path")).alias("_tokens"),
    )
    labelled = base.where("_fit is not null").select(F.col("_tokens").alias("tokens"), F.col("_fit.verdict").alias("verdict"))
    if labelled.isEmpty():
        mined = pages.sparkSession.createDataFrame(
            [], "rule_id long, tokens array<string>, verdict string, confidence double, support double"
        )
    else:
        mined = stored(mine_rules(labelled, min_support, min_confidence), "url-mined")

    index = mined.select(F.explode("tokens").alias("_token"), "rule_id")
    indexed = index.agg(F.array_sort(F.collect_set("_token")).alias("_known")).first()["_known"]
    known = F.array(*[F.lit(t) for t in indexed]) if indexed else F.array().cast("array<string>")
    base = base.withColumn("_key", F.concat_ws("\n", F.array_sort(F.array_intersect("_tokens", known))))

    keys = base.where("_fit is null").select("_key").distinct()
    hits = (
        keys.select("_key", F.explode(F.split("_key", "\n")).alias("_token"))
        .join(index, "_token")
        .groupBy("_key", "rule_id")
        .agg(F.count("*").alias("_hits"))
        .join(mined, "rule_id")
        .where(F.col("_hits") == F.size("tokens"))
    )
    order = F.struct("confidence", "support", F.size("tokens").alias("size"), "verdict", "tokens")
    best = hits.groupBy("_key").agg(F.max(order).alias("_mined"))
    return base.join(stored(best, "url-verdicts"), "_key", "left").select(
        F.col("_id").alias(id_col),
        "host",
        "path",
        F.col("_fit.rule").alias("rule"),
        F.coalesce("_fit.verdict", "_mined.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("_fit").isNull(), F.col("_mined.tokens")).alias("mined_tokens"),
        F.when(F.col("_fit").isNull(), F.col("_mined.confidence")).alias("confidence"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every stored page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"))

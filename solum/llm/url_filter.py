"""URL filter: allow and block rules, and a classifier for all other addresses.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is trained from a small labelled URL table, and scores every URL
on the JVM side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
MAX_LABELLED = 50_000

Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def with_parts(df: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """``id, host, path``; both parts are empty for a null url or one without ``://``."""
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    return df.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest ``(host, path, verdict)`` rule that fits ``host`` and ``path``, or null.

    A rule fits its own host and every subdomain, when the path starts with its
    path. The result is a struct of ``rule`` and ``verdict``.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(
            found
        )
    return found


def with_ngrams(parts: DataFrame, sizes: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """Add ``grams``: character n-grams of host and path, marked by their part."""

    def grams(part: str, mark: str) -> Column:
        text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
        lists = [
            F.when(
                F.length(text) >= n,
                F.transform(
                    F.sequence(F.lit(1), F.length(text) - (n - 1)),
                    lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))),
                ),
            ).otherwise(F.array().cast("array<string>"))
            for n in sizes
        ]
        return F.concat(*lists)

    return parts.withColumn("grams", F.concat(grams("host", "h:"), grams("path", "p:")))


def hasher() -> HashingTF:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")


def train(
    labelled: DataFrame, url_col: str = "url", label_col: str = "label", max_labelled: int = MAX_LABELLED
) -> LogisticRegressionModel:
    """Fit the classifier on labelled URLs; label 1 means block.

    Trains on at most ``max_labelled`` rows, those with the least URL hashes.
    Rows with a null url or label are ignored.
    """
    rows = labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label")).dropna()
    rows = rows.orderBy(F.xxhash64("url"), "url", "label").limit(max_labelled).coalesce(1)
    parts = rows.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    features = hasher().transform(with_ngrams(parts)).select("label", "features").persist()
    try:
        blocked = features.agg(F.avg("label")).first()[0] or 0.5
        # both labels weigh the same in total, however many examples each has
        weight = F.when(F.col("label") == 1, 0.5 / blocked).otherwise(0.5 / (1 - blocked) if blocked < 1 else 1.0)
        regression = LogisticRegression(regParam=0.0001, maxIter=30, standardization=False, weightCol="weight")
        return regression.fit(features.withColumn("weight", weight))
    finally:
        features.unpersist()


def filter_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """One row per page: its id, ``host, path, rule, verdict, block_score``.

    The longest fitting rule decides; where none fits, the classifier blocks a
    URL whose ``block_score`` reaches ``threshold``. A null url, or one without
    ``://``, has an empty host and path and is scored like any other. Repeated
    rows each get their result; other columns are ignored.
    """
    parts = with_ngrams(with_parts(pages, id_col, url_col))
    scored = train(labelled).transform(hasher().transform(parts))
    scored = scored.withColumn("block_score", vector_to_array("probability")[1]).withColumn(
        "found", matching_rule(rules)
    )
    learned = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), learned).alias("verdict"),
        "block_score",
    )

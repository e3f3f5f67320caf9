"""URL filtering by host rules and, where none fits, by boosted trees on lexical features.

Everything runs as column expressions and Spark's own trees, in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.session import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, below a path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Position in ``rules`` of the longest that fits, or null."""
    found = F.lit(None).cast("int")
    for i, rule in sorted(enumerate(rules), key=lambda x: len(x[1].name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, i).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of the character distribution."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    terms = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c == "", 0.0).otherwise(-share(c) * F.log2(share(c))))
    return F.when(size > 0, F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written."""
    url = F.coalesce(url, F.lit(""))
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    long = F.greatest(F.length(url), F.lit(1))
    return {
        "f_length": F.length(url),
        "f_host_length": F.length(host),
        "f_host_depth": count(host, "."),
        "f_path_depth": count(path, "/"),
        "f_digit_ratio": count(url, "0123456789") / long,
        "f_hyphens": count(host, "-"),
        "f_entropy": _entropy(host),
        "f_parameters": count(url, "=&"),
    }


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def label_sample(urls: DataFrame, labelled: int) -> DataFrame:
    """Distinct labelled URLs, about ``labelled`` at most, chosen by their hash.

    Up to half of them come from either label, so the rarer one is never missed;
    the other label fills the rest. ``weight`` is the number of URLs that one stands for.
    """
    known = urls.where("label is not null")
    there = {r["label"]: max(1, r["n"]) for r in known.groupBy("label").agg(F.approx_count_distinct("url").alias("n")).collect()}
    rarer = min(labelled / 2, *there.values()) if len(there) > 1 else 0
    share = F.lit(1.0)
    for label, n in there.items():
        bound = labelled / 2 if n <= labelled / 2 else labelled - rarer
        share = F.when(F.col("label") == label, min(1.0, bound / n)).otherwise(share)
    chosen = known.withColumn("share", share).where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    return chosen.groupBy("url", "host", "path").agg(F.max("label").alias("label"), (1 / F.max_by("share", "label")).alias("weight"))


def judge_urls(df: DataFrame, url: str, rules: list[Rule], labels: str | None = None, labelled: int = 20_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row.

    The longest rule that fits decides. Other URLs are judged by boosted trees,
    trained on the URLs with a label: column ``labels`` (1: block, 0: allow), or
    else the verdicts of the rules. ``labelled`` bounds the URLs trained on;
    suffix statistics are the smoothed shares of blocked ones among these. Each
    counts for all URLs that it stands for, so a rare label stays rare.
    Without labels of both kinds the trees have nothing to tell apart, and every
    URL takes the only known verdict, or ``allow``. A null URL has an empty host.
    The added names and ``f_*`` must be free in ``df``.
    """
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    rows = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumn("_rule", rule)
    pick = lambda what: F.get(F.array(*[F.lit(x) for x in what]), F.col("_rule")) if rules else F.lit(None).cast("string")
    rows = rows.withColumns({"rule": pick([r.name for r in rules]), "_verdict": pick([r.verdict for r in rules])})
    label = F.col(labels) if labels else F.when(F.col("_verdict") == BLOCK, 1).when(F.col("_verdict") == ALLOW, 0)
    sample = materialize(label_sample(
        rows.select(F.col(url).alias("url"), "host", "path", label.cast("double").alias("label")), labelled), "url-labels")
    kinds = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if len(kinds) < 2:
        only = BLOCK if 1.0 in kinds else ALLOW
        judged = rows.withColumns({"block_score": F.lit(float(only == BLOCK)), "_model": F.lit(only)})
    else:
        overall = kinds[1.0] / (kinds[0.0] + kinds[1.0])
        suffixes = sample.groupBy(_suffix(F.col("host")).alias("_suffix")).agg(
            ((F.sum(F.col("label") * F.col("weight")) + 10 * overall) / (F.sum("weight") + 10)).alias("_blocked"))
        suffixes = materialize(suffixes, "url-suffixes")

        def described(table: DataFrame, column: str) -> DataFrame:
            features = lexical_features(F.col(column), F.col("host"), F.col("path"))
            table = table.withColumns(features).withColumn("_suffix", _suffix(F.col("host"))).join(suffixes, "_suffix", "left")
            table = table.withColumn("f_suffix", F.coalesce("_blocked", F.lit(overall))).drop("_suffix", "_blocked")
            return VectorAssembler(inputCols=[*features, "f_suffix"], outputCol="f_all").transform(table)

        trees = GBTClassifier(featuresCol="f_all", labelCol="label", weightCol="weight", predictionCol="_class", maxIter=12, maxDepth=4,
                              maxBins=32, seed=7).setRawPredictionCol("_raw").setProbabilityCol("_chance")
        model = trees.fit(described(sample, "url"))
        judged = model.transform(described(rows, url)).withColumns({
            "block_score": F.element_at(vector_to_array("_chance"), 2),
            "_model": F.when(F.col("_class") == 1, BLOCK).otherwise(ALLOW)})
        judged = judged.drop("f_all", "f_suffix", "_class", "_raw", "_chance", *lexical_features(F.lit(""), F.lit(""), F.lit("")))
    return judged.withColumn("verdict", F.coalesce("_verdict", "_model")).drop("_rule", "_verdict", "_model")


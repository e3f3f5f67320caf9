"""Drift jobs: live scores and features against what the model was trained and checked on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.jobs import sql as S
from txnrisk.operators import metrics as M
from txnrisk.plans.features import RAW_INPUTS, row_features
from txnrisk.session import configure, materialize
from txnrisk.sources import messages as MS
from txnrisk.sources.tables import base_txns, read_table, txn_scores

QUANTILES = (50, 90, 99)


def _quantile(percent: int, below: str, at: str, total: str) -> Column:
    """Smallest score with ``percent`` % of the rows at or below it."""
    return F.min(F.when((F.col(below) + F.col(at)) * 100 >= F.col(total) * percent, F.col("score")))


def score_drift(spark: SparkSession, data_dir: str, model_name: str = "boosted_trees") -> DataFrame:
    """Per day of event time, live fraud probabilities against the model's validation scores."""
    configure(spark)
    live = MS.decode_decisions(read_table(spark, data_dir, "decision_messages")).where("is_prediction").select(
        "event_id", "partition", "offset", F.col("probability").alias("score"),
        C.parse_timestamp("transaction_time").cast("date").cast("string").alias("day"))
    live = MS.first_delivery(live).where(F.col("score").isNotNull() & ~F.isnan("score"))
    live = materialize(live.select(F.coalesce("day", F.lit("unknown")).alias("day"), "score", F.lit(1).alias("label")), "live-scores")
    baseline = txn_scores(spark, data_dir).where(
        (F.col("split") == "validation") & (F.col("model_name") == model_name) & F.col("score").isNotNull())
    # The baseline counts as positive, so that one table gives its distribution at every live score.
    both = M.score_table(live.select("score", F.lit(0).alias("label")).unionByName(
        baseline.select("score", F.lit(1).alias("label"))), [])
    base = both.agg(
        F.try_divide(F.sum(F.col("score") * F.col("pos")), F.sum("pos")).alias("baseline_mean"),
        *[F.when(F.max("P") > 0, _quantile(q, "pos_below", "pos", "P")).alias(f"baseline_p{q}") for q in QUANTILES])
    at_score = both.select("score", *[F.try_divide(c, F.col("P")).alias(n) for n, c in (
        ("_under", F.col("pos_below").cast("double")), ("_upto", (F.col("pos_below") + F.col("pos")).cast("double")))])
    days = M.score_table(live, ["day"]).join(at_score, "score")
    # Between two scores of a day only the baseline grows, so the largest gap is at a score or just below one.
    gap = F.greatest(F.abs(F.col("pos_below") / F.col("P") - F.col("_under")),
                     F.abs((F.col("pos_below") + F.col("pos")) / F.col("P") - F.col("_upto")))
    per = days.groupBy("day").agg(
        F.sum("pos").alias("records"), (F.sum(F.col("score") * F.col("pos")) / F.sum("pos")).alias("mean"),
        *[_quantile(q, "pos_below", "pos", "P").alias(f"p{q}") for q in QUANTILES], F.max(gap).alias("max_gap"))
    return per.crossJoin(F.broadcast(base)).select(
        F.when(F.col("day") != "unknown", F.col("day")).cast("date").alias("day"), "records", "mean",
        *[f"p{q}" for q in QUANTILES], "baseline_mean", *[f"baseline_p{q}" for q in QUANTILES], "max_gap")


SCORE_DRIFT_SQL = f"""
WITH m AS (SELECT "partition" p, "offset" o, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
           FROM decision_messages),
r AS (SELECT p, o, j->>'$.original_data.event_id' AS id, TRY_CAST(j->>'$.prediction.Probability' AS DOUBLE) AS x,
        j->>'$.original_data.trans_date_trans_time' AS t FROM m WHERE json_type(j, '$.prediction') = 'OBJECT'),
f AS (SELECT * FROM r WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY p, o) = 1
      UNION ALL SELECT * FROM r WHERE id IS NULL),
l AS (SELECT coalesce(CAST(CAST({S.parse_ts('t')} AS DATE) AS VARCHAR), '') AS d, x FROM f WHERE x IS NOT NULL),
b AS (SELECT score AS x FROM txn_scores WHERE split = 'validation' AND model_name = 'boosted_trees' AND score IS NOT NULL),
grid AS (SELECT d, x FROM (SELECT DISTINCT d FROM l), (SELECT x FROM l UNION SELECT x FROM b)),
ln AS (SELECT d, x, count(*) AS n FROM l GROUP BY 1, 2), bn AS (SELECT x, count(*) AS n FROM b GROUP BY 1),
cum AS (SELECT grid.d, sum(coalesce(ln.n, 0)) OVER w / sum(coalesce(ln.n, 0)) OVER (PARTITION BY grid.d) AS fl,
          sum(coalesce(bn.n, 0)) OVER w / nullif(sum(coalesce(bn.n, 0)) OVER (PARTITION BY grid.d), 0) AS fb
        FROM grid LEFT JOIN ln ON ln.d = grid.d AND ln.x = grid.x LEFT JOIN bn ON bn.x = grid.x
        WINDOW w AS (PARTITION BY grid.d ORDER BY grid.x)),
g AS (SELECT d, max(abs(fl - fb)) AS max_gap FROM cum GROUP BY 1),
bs AS (SELECT avg(x) m, quantile_disc(x, 0.5) a, quantile_disc(x, 0.9) b, quantile_disc(x, 0.99) c FROM b)
SELECT TRY_CAST(l.d AS DATE) AS day, count(*) AS records, avg(x) AS mean, quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.9) AS p90,
  quantile_disc(x, 0.99) AS p99, any_value(bs.m) AS baseline_mean, any_value(bs.a) AS baseline_p50, any_value(bs.b) AS baseline_p90,
  any_value(bs.c) AS baseline_p99, any_value(g.max_gap) AS max_gap
FROM l JOIN g USING (d) CROSS JOIN bs GROUP BY l.d
"""

NUMBERS = ["amount", "city_population", "distance_to_merchant", "customer_age", "transaction_hour"]
TEXTS = ["merchant_category", "gender"]


def _compared_features(raw: DataFrame, live: int) -> DataFrame:
    """The compared features of raw transactions; null when missing."""
    rows = row_features(raw)
    numbers = {c: F.col("city_pop" if c == "city_population" else c).cast("double") for c in NUMBERS}
    texts = {"merchant_category": C.normalize_category("category"), "gender": C.normalize_gender("gender")}
    return rows.select(F.lit(live).alias("live"), *[c.alias(name) for name, c in (numbers | texts).items()])


def _by_feature(rows: DataFrame) -> DataFrame:
    """One row per transaction and feature, with its value in ``number`` or ``text``."""
    cells = [F.struct(F.lit(c).alias("feature"), C.nan_to_null(c).alias("number"), F.lit(None).cast("string").alias("text"))
             for c in NUMBERS]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.when(F.col(c) != "", F.col(c)).alias("text"))
              for c in TEXTS]
    return rows.select("live", F.inline(F.array(*cells)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, means and distributions of live features against the training table."""
    configure(spark)
    decoded = MS.decode_payloads(read_table(spark, data_dir, "txn_messages"))
    numbers = ("amt", "lat", "long", "merch_lat", "merch_long", "city_pop")
    texts = ("trans_date_trans_time", "dob", "category", "gender")
    payload = F.col("payload")
    # Written once, so that messages are parsed once.
    events = materialize(decoded.select("accepted", "partition", "offset", MS.field(payload, "event_id").alias("event_id"),
                            *[MS.field(payload, c, "double").alias(c) for c in numbers], *[MS.field(payload, c).alias(c) for c in texts]), "live-events").where("accepted")
    cells = _by_feature(materialize(_compared_features(base_txns(spark, data_dir, *RAW_INPUTS), 0).unionByName(
        _compared_features(MS.first_delivery(events), 1)), "compared-features"))

    present = F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    sides = (("training", F.col("live") == 0), ("live", F.col("live") == 1))
    out = cells.groupBy("feature").agg(
        *[F.try_divide(F.count_if(side & ~present) * F.lit(100.0), F.count_if(side)).alias(f"{name}_missing_pct") for name, side in sides],
        *[F.avg(F.when(side, F.col("number"))).alias(f"{name}_mean") for name, side in sides])
    values = cells.where(F.col("number").isNotNull())
    gaps = M.largest_gap(M.score_table(values, ["feature"], "number", "live"), ["feature"])
    counts = cells.where(F.col("text").isNotNull()).groupBy("feature", "text").agg(
        *[F.count_if(side).alias(name) for name, side in sides])
    totals = counts.groupBy("feature").agg(*[F.sum(name).alias(f"all_{name}") for name, _ in sides])
    shares = [F.try_divide(F.col(name).cast("double"), F.col(f"all_{name}")) for name, _ in sides]
    moved = counts.join(totals, "feature").groupBy("feature").agg((F.sum(F.abs(shares[0] - shares[1])) / 2).alias("gap"))
    return out.join(gaps.unionByName(moved), "feature", "left").select(
        "feature", "training_missing_pct", "live_missing_pct", "training_mean", "live_mean", F.col("gap").alias("drift"))


def _features_sql(source: str) -> str:
    feats = S.FEATS.replace("FROM base", f"FROM {source}").replace("feats2", f"{source}_f2").replace("feats", f"{source}_f")
    rows = "\n  UNION ALL ".join(
        [f"SELECT '{n}' AS feature, CAST({c} AS DOUBLE) AS number, NULL AS text FROM {source}_f2" for n, c in zip(
            NUMBERS, ("amount", "city_pop", S.nan_null("distance"), "age", "hr"), strict=True)]
        + [f"SELECT '{n}', NULL, nullif({c}, '') FROM {source}_f2" for n, c in zip(
            TEXTS, (S.norm_category("category"), S.norm_gender("gender")), strict=True)])
    return f"{feats}, {source}_cells AS ({rows})"


_FIELDS = ", ".join([f"TRY_CAST(d->>'$.{c}' AS DOUBLE) AS {c}" for c in ("amt", "lat", "long", "merch_lat", "merch_long", "city_pop")]
                    + [f"d->>'$.{c}' AS {c}" for c in ("trans_date_trans_time", "dob", "category", "gender")])

FEATURE_DRIFT_SQL = f"""
WITH {S.BASE}, j AS (SELECT "partition" p, "offset" o, TRY_CAST(value AS JSON) v FROM txn_messages),
a AS (SELECT p, o, CASE WHEN json_type(v, '$.data') = 'OBJECT' THEN v->'data' ELSE v END AS d FROM j WHERE json_type(v) = 'OBJECT'),
live AS (SELECT {_FIELDS} FROM (SELECT * FROM a WHERE d->>'$.event_id' IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY d->>'$.event_id' ORDER BY p, o) = 1
         UNION ALL SELECT * FROM a WHERE d->>'$.event_id' IS NULL)),
{_features_sql('base')}, {_features_sql('live')},
c AS (SELECT *, 0 AS live FROM base_cells UNION ALL SELECT *, 1 FROM live_cells),
s AS (SELECT feature, 100.0 * count(*) FILTER (WHERE live = 0 AND number IS NULL AND text IS NULL) / nullif(count(*) FILTER (WHERE live = 0), 0) AS tm,
        100.0 * count(*) FILTER (WHERE live = 1 AND number IS NULL AND text IS NULL) / nullif(count(*) FILTER (WHERE live = 1), 0) AS lm,
        avg(number) FILTER (WHERE live = 0) AS ta, avg(number) FILTER (WHERE live = 1) AS la FROM c GROUP BY 1),
n AS (SELECT feature, number, text, count(*) FILTER (WHERE live = 0) AS t, count(*) FILTER (WHERE live = 1) AS l
      FROM c WHERE number IS NOT NULL OR text IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT feature, text, abs(t / nullif(sum(t) OVER f, 0) - l / nullif(sum(l) OVER f, 0)) AS apart,
        abs(sum(t) OVER w / nullif(sum(t) OVER f, 0) - sum(l) OVER w / nullif(sum(l) OVER f, 0)) AS gap
      FROM n WINDOW f AS (PARTITION BY feature), w AS (PARTITION BY feature ORDER BY number)),
k AS (SELECT feature, CASE WHEN count(text) > 0 THEN sum(apart) / 2 ELSE max(gap) END AS drift FROM g GROUP BY 1)
SELECT feature, tm, lm, ta, la, drift FROM s LEFT JOIN k USING (feature)
"""


def policy_money_impact(spark: SparkSession, data_dir: str, target_precision: float = 0.70) -> DataFrame:
    """Money that each model's policy blocks, reviews and approves on test rows, and the fraud in it."""
    configure(spark)
    scores = txn_scores(spark, data_dir).where(F.col("score").isNotNull())
    table = M.score_table(scores.where(F.col("split") == "validation"), ["model_name"], "score", "is_fraud")
    policy = M.threshold_for_precision(M.pr_curve(table, ["model_name"]), ["model_name"], target_precision)
    policy = policy.select("model_name", "decision_threshold", F.round("review_threshold", 9).alias("review_threshold"))
    amounts = base_txns(spark, data_dir, "amt").select("txn_id", C.nan_to_null("amt").alias("amt"))
    block = F.col("score") >= F.coalesce("decision_threshold", F.lit(0.5))
    review = F.col("score") >= F.coalesce("review_threshold", F.lit(0.2))
    # One policy row per model: a bounded broadcast side.
    rows = scores.where(F.col("split") == "test").join(F.broadcast(policy), "model_name", "left").select(
        "txn_id", "model_name", (F.col("is_fraud") == 1).alias("fraud"),
        F.when(block, "Auto-Block").when(review, "Manual Review").otherwise("Auto-Approve").alias("action"))
    amount = F.coalesce("amt", F.lit(0.0))
    per = rows.join(amounts, "txn_id", "left").groupBy("model_name", "action").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(amount).alias("amount"), F.count_if("fraud").alias("frauds"),
        F.sum(F.when(F.col("fraud"), amount).otherwise(0.0)).alias("fraud_amount"))
    whole = per.groupBy("model_name").agg(F.sum("fraud_amount").alias("_all"))
    return per.join(whole, "model_name").select(
        "model_name", "action", "transactions", "amount", "frauds", "fraud_amount",
        F.try_divide(F.col("fraud_amount") * 100, F.col("_all")).alias("fraud_amount_pct"))


POLICY_MONEY_IMPACT_SQL = f"""
WITH {S.BASE}, s AS (SELECT * FROM txn_scores WHERE score IS NOT NULL),
v AS (SELECT model_name, score AS t, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) AS n FROM s WHERE split = 'validation' GROUP BY 1, 2),
c AS (SELECT model_name, t, sum(pos) OVER w AS tp, sum(n) OVER w AS flagged, sum(pos) OVER (PARTITION BY model_name) AS p
      FROM v WINDOW w AS (PARTITION BY model_name ORDER BY t DESC)),
d AS (SELECT model_name, t FROM c QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp / flagged >= 0.70 DESC,
        CASE WHEN tp / flagged >= 0.70 THEN tp ELSE coalesce(2 * tp / nullif(flagged + p, 0), 0) END DESC, t) = 1),
r AS (SELECT s.model_name, s.is_fraud = 1 AS fraud, CASE WHEN score >= coalesce(t, 0.5) THEN 'Auto-Block'
        WHEN score >= coalesce(round(0.4 * t, 9), 0.2) THEN 'Manual Review' ELSE 'Auto-Approve' END AS action,
        coalesce({S.nan_null('b.amt')}, 0) AS amt
      FROM s LEFT JOIN d USING (model_name) LEFT JOIN base b ON b.txn_id = s.txn_id WHERE split = 'test'),
g AS (SELECT model_name, action, count(*) AS transactions, sum(amt) AS amount, count(*) FILTER (WHERE fraud) AS frauds,
        coalesce(sum(amt) FILTER (WHERE fraud), 0) AS fraud_amount FROM r GROUP BY 1, 2)
SELECT *, 100 * fraud_amount / nullif(sum(fraud_amount) OVER (PARTITION BY model_name), 0) AS fraud_amount_pct FROM g
"""

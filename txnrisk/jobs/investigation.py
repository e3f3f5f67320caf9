"""Jobs for the people who look into fraud: cases, stolen card data, reasons and honest probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.jobs import sql as S
from txnrisk.jobs.models import training_table
from txnrisk.jobs.pipelines import fit_with_policy
from txnrisk.operators.calibration import calibrate, fit_calibration
from txnrisk.operators.history import DAY_SECONDS
from txnrisk.plans import models as MD
from txnrisk.plans.reasons import strongest_inputs, typical_values
from txnrisk.session import configure, materialize, work_dir
from txnrisk.sources import messages as MS
from txnrisk.sources.tables import card_txns, read_table, txn_scores


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores with the fraud rate observed at such scores on validation rows.

    Resampling and class weights distort scores; the rate is what a threshold should be compared with.
    """
    configure(spark)
    scores = txn_scores(spark, data_dir).where(F.col("score").isNotNull() & ~F.isnan("score"))
    root = work_dir(spark, "calibration")
    fit_calibration(scores.where(F.col("split") == "validation"), root)
    test = scores.where(F.col("split") == "test").select("model_name", "txn_id", "score")
    return calibrate(spark, test, root).select("model_name", "txn_id", "score", "calibrated")


# The fitted rate at a score is the largest, over all starts at or below it, of the smallest mean label
# over all ends at or above it.
CALIBRATE_SCORES_SQL = """
WITH s AS (SELECT * FROM txn_scores WHERE score IS NOT NULL AND NOT isnan(score)),
v AS (SELECT model_name, score, count(*) AS n, sum(is_fraud) AS p FROM s WHERE split = 'validation' GROUP BY 1, 2),
c AS (SELECT *, row_number() OVER w AS i, sum(n) OVER w AS ns, sum(p) OVER w AS ps FROM v WINDOW w AS (PARTITION BY model_name ORDER BY score)),
runs AS (SELECT a.model_name, a.i AS a, b.i AS b, (b.ps - a.ps + a.p) / (b.ns - a.ns + a.n) AS m
         FROM c a JOIN c b ON a.model_name = b.model_name AND a.i <= b.i),
low AS (SELECT model_name, a, b AS i, min(m) OVER (PARTITION BY model_name, a ORDER BY b DESC) AS m FROM runs),
f AS (SELECT model_name, i, max(m) AS f FROM low GROUP BY 1, 2),
k AS (SELECT model_name, score AS x, f, lead(score) OVER w AS x2, lead(f) OVER w AS f2, min(score) OVER (PARTITION BY model_name) AS lowest
      FROM c JOIN f USING (model_name, i) WINDOW w AS (PARTITION BY model_name ORDER BY score)),
t AS (SELECT s.model_name, txn_id, s.score, greatest(s.score, lowest) AS y FROM s
      LEFT JOIN (SELECT DISTINCT model_name, lowest FROM k) USING (model_name) WHERE split = 'test')
SELECT t.model_name, txn_id, score, CASE WHEN x2 IS NULL THEN f ELSE f + (f2 - f) * (y - x) / (x2 - x) END AS calibrated
FROM t ASOF LEFT JOIN k ON t.model_name = k.model_name AND t.y >= k.x
"""


def compromised_merchants(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Merchants by how many of the cards used there saw their first fraud within ``days``.

    Purchases are first reduced to the earliest and latest one per card, merchant and period of ``days``.
    The time before a fraud touches two periods: in the first the latest purchase decides, in the second
    the earliest. So a busy card costs no more than its merchants times the periods.
    """
    configure(spark)
    span = days * DAY_SECONDS
    rows = card_txns(spark, data_dir).where("merchant IS NOT NULL AND unix_time IS NOT NULL AND cc_num IS NOT NULL").select(
        "cc_num", "merchant", F.col("unix_time").alias("t"), "is_fraud")
    first_fraud = rows.where("is_fraud = 1").groupBy("cc_num").agg(F.min("t").alias("fraud"))
    bought = rows.where("is_fraud = 0").groupBy("merchant", "cc_num", F.floor(F.col("t") / span).alias("period")).agg(
        F.min("t").alias("earliest"), F.max("t").alias("latest"))
    ahead = [F.col("fraud") - F.col(c) for c in ("earliest", "latest")]
    per_card = bought.join(first_fraud, "cc_num", "left").where("fraud IS NULL OR earliest < fraud").groupBy(
        "merchant", "cc_num").agg(F.coalesce(F.bool_or(ahead[0].between(1, span) | ahead[1].between(1, span)), F.lit(False)).alias("hit"))
    per = materialize(per_card.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("exposed_cards"), F.count_if("hit").alias("hit_cards")), "merchant-exposure")
    overall = per.agg((F.sum("hit_cards") / F.sum("exposed_cards")).alias("overall"))  # one row
    rate = F.col("hit_cards") / F.col("exposed_cards")
    return per.crossJoin(F.broadcast(overall)).select(
        "merchant", "exposed_cards", "hit_cards", rate.alias("hit_rate"), F.try_divide(rate, F.col("overall")).alias("lift"))


COMPROMISED_MERCHANTS_SQL = """
WITH r AS (SELECT DISTINCT txn_id, cc_num, merchant, unix_time AS t, is_fraud FROM card_txns
           WHERE merchant IS NOT NULL AND unix_time IS NOT NULL AND is_fraud IS NOT NULL),
f AS (SELECT cc_num, min(t) AS fraud FROM r WHERE is_fraud = 1 GROUP BY 1),
p AS (SELECT merchant, cc_num, bool_or(coalesce(fraud - t BETWEEN 1 AND 2592000, false)) AS hit
      FROM r LEFT JOIN f USING (cc_num) WHERE is_fraud = 0 AND (fraud IS NULL OR t < fraud) GROUP BY 1, 2),
m AS (SELECT merchant, count(*) AS exposed, count(*) FILTER (WHERE hit) AS hits FROM p GROUP BY 1)
SELECT merchant, exposed, hits, hits / exposed, (hits / exposed) / nullif(sum(hits) OVER () / sum(exposed) OVER (), 0) FROM m
"""


def review_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged decisions of a card grouped into cases, which end when the card has no flag for more than 24 hours.

    Flags of one card and day always belong together, so they are added up first. Cases are then found
    among a card's days, and a missed fraud looks up the case of its own day.
    """
    configure(spark)
    decided = MS.first_delivery(MS.decode_decisions(read_table(spark, data_dir, "decision_messages")).where("is_prediction").select(
        "event_id", "partition", "offset", F.col("msg_cc_num").alias("cc_num"), C.parse_timestamp("transaction_time").alias("t"),
        F.coalesce(F.col("prediction") == 1, F.lit(False)).alias("flagged"), "action", "amt", "probability", "label"))
    decided = materialize(decided.where("cc_num IS NOT NULL AND t IS NOT NULL").withColumn("day", F.to_date("t")), "decisions")
    days = decided.where("flagged").groupBy("cc_num", "day").agg(
        F.min("t").alias("opened"), F.max("t").alias("closed"), F.count(F.lit(1)).alias("flagged"),
        F.count_if(F.col("action") == "Auto-Block").alias("blocked"), F.sum(F.coalesce("amt", F.lit(0.0))).alias("amount"),
        F.max("probability").alias("max_probability"))
    by_day = Window.partitionBy("cc_num").orderBy("day")
    idle = F.unix_timestamp("opened") - F.unix_timestamp(F.lag("closed").over(by_day))
    days = days.withColumn("new", F.coalesce(idle > DAY_SECONDS, F.lit(True)).cast("int"))
    cases = materialize(days.withColumn("case", F.sum("new").over(by_day)).groupBy("cc_num", "case").agg(
        F.min("opened").alias("opened"), F.max("closed").alias("closed"), *[F.sum(c).alias(c) for c in ("flagged", "blocked", "amount")],
        F.max("max_probability").alias("max_probability")), "cases")
    covered = cases.select("cc_num", "case", "opened", "closed",
                           F.explode(F.sequence(F.to_date("opened"), F.to_date("closed"))).alias("day"))
    missed = decided.where("NOT flagged AND label = 1").select("cc_num", "day", "t").join(covered, ["cc_num", "day"]).where(
        "t BETWEEN opened AND closed").groupBy("cc_num", "case").agg(F.count(F.lit(1)).alias("missed"))
    return cases.join(missed, ["cc_num", "case"], "left").select(
        "cc_num", "opened", "closed", "flagged", "blocked", "amount", "max_probability",
        F.coalesce("missed", F.lit(0)).cast("long").alias("missed_frauds"))


REVIEW_CASES_SQL = f"""
WITH m AS (SELECT "partition" p, "offset" o, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
           FROM decision_messages),
r AS (SELECT p, o, j->>'$.original_data.event_id' AS id, j->>'$.cc_num' AS card, j->>'$.original_data.trans_date_trans_time' AS text,
        coalesce(TRY_CAST(j->>'$.prediction.Prediction' AS INTEGER) = 1, false) AS flag, j->>'$.prediction.Action' AS action,
        TRY_CAST(j->>'$.original_data.amt' AS DOUBLE) AS amt, TRY_CAST(j->>'$.prediction.Probability' AS DOUBLE) AS prob,
        TRY_CAST(j->>'$.original_data.true_fraud_label' AS INTEGER) AS label FROM m WHERE json_type(j, '$.prediction') = 'OBJECT'),
f AS (SELECT * FROM r WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY p, o) = 1
      UNION ALL SELECT * FROM r WHERE id IS NULL),
d AS (SELECT * FROM (SELECT *, {S.parse_ts('text')} AS t FROM f) WHERE card IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN date_diff('second', lag(t) OVER w, t) <= 86400 THEN 0 ELSE 1 END AS fresh FROM d WHERE flag
      WINDOW w AS (PARTITION BY card ORDER BY t, p, o)),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY card ORDER BY t, p, o ROWS UNBOUNDED PRECEDING) AS c FROM g),
k AS (SELECT card, c, min(t) AS opened, max(t) AS closed, count(*) AS flagged, count(*) FILTER (WHERE action = 'Auto-Block') AS blocked,
        sum(coalesce(amt, 0)) AS amount, max(prob) AS prob FROM n GROUP BY 1, 2)
SELECT card, opened, closed, flagged, blocked, amount, prob,
  (SELECT count(*) FROM d WHERE d.card = k.card AND NOT flag AND label = 1 AND t BETWEEN opened AND closed) FROM k
"""


def explain_flagged(spark: SparkSession, data_dir: str, target_precision: float = 0.70, seed: int = 42) -> DataFrame:
    """For each test transaction that a fraud model flags for review, the three inputs that raised its probability most."""
    rows = training_table(spark, data_dir)
    model, _, review = fit_with_policy(rows, target_precision, seed)
    flagged = MD.fraud_probability(model, rows.where(F.col("split") == "test")).where(F.col("probability") >= review)
    typical = typical_values(rows.where(F.col("split") == "train"))
    return strongest_inputs(model, flagged, typical).select(
        "txn_id", "rank", "input", "probability", "probability_without", "effect", F.lit(review).alias("review_threshold"))

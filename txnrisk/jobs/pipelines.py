"""End-to-end jobs: preparation, training with thresholds, backtests and batch scoring."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.jobs import sql as S
from txnrisk.operators import decisions as D
from txnrisk.operators import metrics as M
from txnrisk.operators.sampling import split_stratified, split_three_way, undersample, with_class_weight
from txnrisk.plans import models as MD
from txnrisk.plans import prepare as P
from txnrisk.plans.features import RAW_INPUTS, engineer_features, new_row_features
from txnrisk.plans.recipe import prepared_run
from txnrisk.session import checkpoint_root, configure, materialize, work_dir
from txnrisk.sources import files as IO
from txnrisk.sources.tables import base_rows, base_txns, card_txns, split_labels, txn_scores


def prepare_training_data(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Raw rows to the 29-feature matrix plus label per split, written with the fitted state.

    A finished run on the same files is used again unless ``force`` is set.
    Returns one row per split: rows, positives and the feature count.
    """
    configure(spark)
    raw = card_txns(spark, data_dir)
    root, run = f"{checkpoint_root(spark)}/training-matrix", f"run-{IO.data_version(raw)}"
    # The feature list is written last, so a run without one was not finished.
    if force or run not in IO.list_runs(spark, f"{root}/feature_list"):
        rows = materialize(P.engineered_with_split(base_rows(raw, *RAW_INPUTS)), "engineered-split")
        model = P.fit_preparation(rows)
        model.write().overwrite().save(f"{root}/preparation_model/{run}")
        IO.write_run(P.model_matrix(model, rows), f"{root}/matrix", run, force=True)
        features = spark.createDataFrame([(i, c) for i, c in enumerate(P.MODEL_COLUMNS)], "position int, feature string")
        IO.write_run(features.coalesce(1), f"{root}/feature_list", run, force=True)
    return IO.read_run(spark, f"{root}/matrix", run).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_fraud") == 1).alias("positives"),
        F.lit(len(P.MODEL_COLUMNS)).alias("features"),
    )


#: Two ways to prepare transactions: keep all rows, or only those with a known population.
RECIPES = {
    "A": [("median", ["amount", "city_population"]), ("log", ["amount"]), ("cap", ["amount"]), ("scale", ["amount_log"])],
    "B": [("drop_missing", ["city_population"]), ("cap", ["amount", "city_population"]), ("log", ["amount"])],
}


def prepare_with_stages(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Transactions prepared by two recipes; a finished run on the same files is used again."""
    configure(spark)
    version = IO.data_version(card_txns(spark, data_dir))
    rows = base_txns(spark, data_dir, "amt", "city_pop").select(
        "txn_id", C.nan_to_null("amt").alias("amount"), F.col("city_pop").cast("double").alias("city_population"))
    out = None
    for plan, recipe in RECIPES.items():
        name = hashlib.sha256(f"{version} {recipe}".encode()).hexdigest()[:16]
        run = prepared_run(rows, recipe, f"{checkpoint_root(spark)}/prepared-transactions", f"run-{name}", force)
        run = run.select(F.lit(plan).alias("plan"), "txn_id", "amount", "city_population", "amount_log")
        out = run if out is None else out.unionByName(run)
    return out


_CAP = "least(greatest({x}, avg({x}) OVER () - 3 * stddev_samp({x}) OVER ()), avg({x}) OVER () + 3 * stddev_samp({x}) OVER ())"

PREPARE_WITH_STAGES_SQL = f"""
WITH {S.BASE}, r AS (SELECT txn_id, {S.nan_null('amt')} AS a, CAST(city_pop AS DOUBLE) AS p FROM base),
q AS (SELECT quantile_disc(a, 0.5) AS ma, quantile_disc(p, 0.5) AS mp FROM r),
a1 AS (SELECT txn_id, coalesce(a, ma) AS a, coalesce(p, mp) AS p FROM r, q),
a2 AS (SELECT *, CASE WHEN a > -1 THEN ln(1 + a) END AS g FROM a1),
b1 AS (SELECT txn_id, CASE WHEN a IS NOT NULL THEN {_CAP.format(x='a')} END AS a, {_CAP.format(x='p')} AS p FROM r WHERE p IS NOT NULL)
SELECT 'A' AS plan, txn_id, CASE WHEN a IS NOT NULL THEN {_CAP.format(x='a')} END AS amount, p AS city_population,
  CASE WHEN stddev_samp(g) OVER () = 0 THEN g * 0 ELSE (g - avg(g) OVER ()) / stddev_samp(g) OVER () END AS amount_log FROM a2
UNION ALL SELECT 'B', txn_id, a, p, CASE WHEN a > -1 THEN ln(1 + a) END FROM b1
"""


def fit_with_policy(rows: DataFrame, target_precision: float, seed: int) -> tuple[PipelineModel, float, float]:
    """Boosted trees on the undersampled training rows, thresholds on the validation rows."""
    # Fitting reads these rows about ten times: choose them once.
    chosen = undersample(rows.where(F.col("split") == "train"), "label", 20, "txn_id", seed).persist()
    # Trees draw rows by their place, so rows are put in places that depend on nothing but their keys.
    train = chosen.repartition(chosen.count() // 500_000 + 1, "txn_id").sortWithinPartitions("txn_id")
    model = MD.fit(with_class_weight(train, "label", "weight"), "gbt", "weight")
    chosen.unpersist()
    val = MD.fraud_probability(model, rows.where(F.col("split") == "validation")).select("label", "probability", F.lit(1).alias("_g"))
    val = materialize(val, "validation-scores")  # the curve reads them several times
    curve = M.pr_curve(M.score_table(val, ["_g"], "probability", "label"), ["_g"])
    policy = M.threshold_for_precision(curve, ["_g"], target_precision).first()
    if policy is None:
        return model, D.DEFAULT_DECISION, D.DEFAULT_REVIEW
    return model, float(policy["decision_threshold"]), float(policy["review_threshold"])


def fit_on_past(past: DataFrame, target_precision: float = 0.70, seed: int = 42) -> tuple[PipelineModel, float, float]:
    """The training job's model and thresholds from ``past`` rows, 15 % of which serve for validation."""
    past = split_stratified(past, "label", 0.15, "txn_id", seed)
    past = materialize(past.replace({"test": "validation"}, subset=["split"]), "earlier-rows")
    return fit_with_policy(past, target_precision, seed)


def train_and_evaluate(spark: SparkSession, data_dir: str, target_precision: float = 0.70,
                       seed: int = 42) -> DataFrame:
    """Training job: stratified splits, undersampling, boosted trees, thresholds on validation,
    test metrics; saves model, policy, metrics and splits. One row per metric."""
    configure(spark)
    eng = engineer_features(base_txns(spark, data_dir, *RAW_INPUTS))
    rows = MD.model_input(eng).where(F.col("label").isNotNull())
    rows = materialize(split_three_way(rows, "label", 0.2, 0.15, "txn_id", seed, seed + 1), "training-rows")
    root = work_dir(spark, "training")
    rows.select("txn_id", "split").write.mode("overwrite").parquet(f"{root}/splits")

    model, decision, review = fit_with_policy(rows, target_precision, seed)
    MD.save(spark, model, f"{root}/model", decision, review, target_precision,
            params={"model": "gbt", "maxIter": 20, "maxDepth": 8})

    test = MD.fraud_probability(model, rows.where(F.col("split") == "test")).withColumn("_g", F.lit(1))
    m = M.binary_metrics(test, ["_g"], decision, "probability", "label")
    table = M.score_table(test, ["_g"], "probability", "label")
    auc = M.roc_auc(table, ["_g"]).select("_g", "roc_auc")
    ap = M.average_precision(M.pr_curve(table, ["_g"]), ["_g"])
    sizes = rows.groupBy(F.lit(1).alias("_g")).agg(
        F.count_if(F.col("split") == "test").alias("test_rows")
    ).crossJoin(undersample(rows.where(F.col("split") == "train"), "label", 20, "txn_id", seed).agg(
        F.count(F.lit(1)).alias("train_rows")))
    wide = m.join(auc, "_g").join(ap, "_g").join(sizes, "_g").select(
        "precision", "recall", "f1", "accuracy", "roc_auc", "average_precision",
        F.lit(decision).alias("decision_threshold"), F.lit(review).alias("review_threshold"),
        F.col("train_rows").cast("double").alias("train_rows"), F.col("test_rows").cast("double").alias("test_rows"),
    )
    names = wide.columns
    metrics = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
    ])).alias("r")).select("r.*")
    metrics.write.mode("overwrite").parquet(f"{root}/metrics")
    out = spark.read.parquet(f"{root}/metrics")
    return out


def score_table(spark: SparkSession, base: DataFrame, model_path: str) -> DataFrame:
    """Score base rows with a saved model and its policy: probability and decision per row."""
    return score_engineered(spark, engineer_features(base), model_path)


def score_engineered(spark: SparkSession, engineered: DataFrame, model_path: str) -> DataFrame:
    """Score engineered rows with a saved model and its policy."""
    model, policy = MD.load(spark, model_path)
    rows = MD.model_input(engineered)
    scored = MD.fraud_probability(model, rows)
    cols = D.decision_columns(F.col("probability"), float(policy["decision_threshold"]),
                              float(policy["review_threshold"]))
    return scored.select("txn_id", "cc_num", "probability", *[v.alias(k) for k, v in cols.items()])


def scoring_model(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved logistic model of these transactions, which the first call fits."""
    raw = card_txns(spark, data_dir)
    path = f"{checkpoint_root(spark)}/models/logistic-{IO.data_version(raw)}"
    if not MD.is_saved(spark, path):
        rows = MD.model_input(engineer_features(base_rows(raw, *RAW_INPUTS))).where(F.col("label").isNotNull())
        splits = split_labels(txn_scores(spark, data_dir)).select("txn_id", "split")
        train = materialize(rows.join(splits, "txn_id").where(F.col("split") == "train"), "training-rows")
        model = MD.fit(with_class_weight(train, "label", "weight"), "lr", "weight")
        MD.save(spark, model, path, D.DEFAULT_DECISION, D.DEFAULT_REVIEW)
    return path


def score_table_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every base transaction scored with a saved model and its policy."""
    configure(spark)
    return score_table(spark, base_txns(spark, data_dir, *RAW_INPUTS), model_path or scoring_model(spark, data_dir))


def score_new(spark: SparkSession, base: DataFrame, model_path: str, store: str) -> None:
    """Score those of the given base rows that have no stored score, and append them to ``store``.

    Velocity counts all given rows, scored earlier or not. A repeated run adds nothing.
    Of rows scored earlier only the ids are read, and the day before a new row of the
    same card; so the work follows the new rows, not the history.
    """
    new = base.select("txn_id", "cc_num", "unix_time")
    try:
        new = new.join(spark.read.parquet(store).select("txn_id"), "txn_id", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    new = materialize(new, "new-rows")
    scored = score_engineered(spark, new_row_features(base, new), model_path).select("txn_id", "probability")
    # Written aside first, as a table can't be read and appended to at once.
    materialize(scored, "new-scores").write.mode("append").parquet(store)


def score_new_transactions(spark: SparkSession, data_dir: str, limit: int = 1717200000) -> DataFrame:
    """Three runs of the recurring scoring job: up to a time, then all rows, then all again."""
    configure(spark)
    # Every run reads these rows several times: de-duplicate them once.
    base = materialize(base_txns(spark, data_dir, *RAW_INPUTS), "base-rows")
    model_path = scoring_model(spark, data_dir)
    store = f"{work_dir(spark, 'stored-scores')}/scores"
    for given in (base.where(F.col("unix_time") < limit), base, base):
        score_new(spark, given, model_path, store)
    whole = score_table(spark, base, model_path).select("txn_id", F.col("probability").alias("full_probability"))
    run = F.when(F.col("unix_time") < limit, 1).otherwise(2)
    return spark.read.parquet(store).join(whole, "txn_id").join(base.select("txn_id", run.alias("run")), "txn_id").select(
        "txn_id", "run", "probability", "full_probability")


def rolling_backtest(spark: SparkSession, data_dir: str, target_precision: float = 0.70, seed: int = 42) -> DataFrame:
    """Per month, the training job's model fitted on all earlier months and tried on that one."""
    configure(spark)
    base = base_txns(spark, data_dir, *RAW_INPUTS)
    month = F.trunc(F.timestamp_seconds("unix_time"), "month").alias("month")
    rows = MD.model_input(engineer_features(base)).where(F.col("label").isNotNull())
    rows = materialize(rows.join(base.where(F.col("unix_time").isNotNull()).select("txn_id", month), "txn_id"), "monthly-rows")
    counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("label") == 1).alias("test_frauds"))
    # One row per month: a single window and a loop over the months are small.
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = counts.withColumns({"train_rows": F.sum("test_rows").over(earlier), "train_frauds": F.sum("test_frauds").over(earlier)})
    months = materialize(months.where(F.col("train_rows").isNotNull()), "months")
    store = f"{work_dir(spark, 'backtest')}/scores"
    schema = "txn_id long, label double, probability double, decision_threshold double, month date"
    spark.createDataFrame([], schema).write.parquet(f"{store}/none")
    stored = [f"{store}/none"]
    for m in months.where("train_frauds > 0 and train_frauds < train_rows").orderBy("month").collect():
        model, decision, _ = fit_on_past(rows.where(F.col("month") < m["month"]), target_precision, seed)
        scored = MD.fraud_probability(model, rows.where(F.col("month") == m["month"]))
        stored.append(f"{store}/{m['month']}")
        scored.select("txn_id", "label", "probability", F.lit(decision).alias("decision_threshold"), "month").write.parquet(stored[-1])
    scores = spark.read.schema(schema).parquet(*stored)
    g = ["month"]
    table = M.score_table(scores, g, "probability", "label")
    cm = M.confusion(scores, ["month", "decision_threshold"], F.col("decision_threshold"), "probability", "label")
    r = M.rates(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    cm = cm.select("month", "decision_threshold", r["precision"].alias("precision"), r["recall"].alias("recall"))
    out = months.join(cm, g, "left").join(M.roc_auc(table, g), g, "left").join(M.average_precision(M.pr_curve(table, g), g), g, "left")
    return out.select("month", "train_rows", "train_frauds", "test_rows", "test_frauds", "decision_threshold", "roc_auc",
                      "average_precision", "precision", "recall")

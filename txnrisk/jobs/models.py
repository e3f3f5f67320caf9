"""Model jobs: fit classifiers on the engineered table and score held-out rows.

Training and test rows follow the split stored with the model scores
(``txn_scores.split``); features come from the engineered table computed on
all base rows (so 24-hour velocity sees the full history) and are imputed
from training rows only.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators import binning as B
from txnrisk.operators import metrics as M
from txnrisk.operators.sampling import with_class_weight
from txnrisk.operators.smote import smote_nc
from txnrisk.plans import models as MD
from txnrisk.plans.features import RAW_INPUTS, engineer_features
from txnrisk.plans.stages import FillImputer
from txnrisk.session import configure, materialize, work_dir
from txnrisk.sources.tables import base_txns, split_labels, txn_scores


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled model-input rows with ``split`` and ``fold``, written once for the repeated passes of fitting."""
    configure(spark)
    eng = engineer_features(base_txns(spark, data_dir, *RAW_INPUTS))
    splits = split_labels(txn_scores(spark, data_dir)).select("txn_id", "split", "fold")
    rows = MD.model_input(eng).where(F.col("label").isNotNull()).join(splits, "txn_id")
    return materialize(rows, "training-table")


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = training_table(spark, data_dir)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _fit_and_score(spark: SparkSession, data_dir: str, model_type: str, weighted: bool = True) -> DataFrame:
    """Fit on training rows, positives weighted negatives / positives, and score test rows."""
    train, test = _train_test(spark, data_dir)
    weight = None
    if weighted:
        train, weight = with_class_weight(train, "label", "weight"), "weight"
    model = MD.fit(train, model_type, weight)
    return MD.fraud_probability(model, test).select("txn_id", "probability")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted logistic regression (up to 1000 iterations); fraud probability of each test row."""
    return _fit_and_score(spark, data_dir, "lr")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One class-weighted Gini tree (depth 8, within the limit of 12); fraud probability of each test row."""
    return _fit_and_score(spark, data_dir, "decision_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest of 100 trees, depth 10; fraud probability of each test row."""
    return _fit_and_score(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, 20 rounds of depth 8, positives weighted negatives / positives."""
    return _fit_and_score(spark, data_dir, "gbt")


def fit_model(spark: SparkSession, data_dir: str, model_types: tuple[str, ...] = MD.MODEL_TYPES) -> DataFrame:
    """Fit each named classifier once: rows used, training accuracy and AUC, fit seconds."""
    train, _ = _train_test(spark, data_dir)
    root = work_dir(spark, "fitted-models")
    parts = []
    for model_type in model_types:
        model, seconds = MD.timed_fit(with_class_weight(train, "label", "weight"), model_type, "weight")
        MD.save(spark, model, f"{root}/{model_type}")
        # Two reports read the scores: score every row once.
        scored = materialize(MD.fraud_probability(model, train).select("label", "prediction", "probability"), "train-scores")
        acc = scored.agg(
            F.count(F.lit(1)).alias("rows_used"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"),
        )
        auc = M.roc_auc(M.score_table(scored.withColumn("_g", F.lit(1)), ["_g"], "probability", "label"), ["_g"])
        parts.append(
            acc.crossJoin(auc.select(F.col("roc_auc").alias("train_auc"))).select(
                F.lit(model_type).alias("model_type"), "rows_used", "train_accuracy", "train_auc",
                F.lit(float(seconds)).alias("fit_seconds"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_scores(train: DataFrame, fit: Callable[[DataFrame], PipelineModel], root: str, fold: str = "fold",
                folds: int = 6, parallelism: int = 3) -> DataFrame:
    """Each training row scored by a model that ``fit`` made without the row's fold; the models are saved.

    Whatever ``fit`` does to its rows (weighting, oversampling) stays inside the training folds.
    """

    def one(k: int) -> DataFrame:
        model = fit(train.where(F.col(fold) != k))
        MD.save(train.sparkSession, model, f"{root}/fold={k}")
        return MD.fraud_probability(model, train.where(F.col(fold) == k)).select(
            "txn_id", fold, "label", "probability"
        )

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scored = list(pool.map(one, range(folds)))
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return out


def cross_validate(spark: SparkSession, data_dir: str, model_type: str = "gbt") -> DataFrame:
    """Six-fold cross-validation by F1; the best fold's model is kept, not refitted."""
    train, _ = _train_test(spark, data_dir)
    root = work_dir(spark, "cv-models")
    scored = fold_scores(train, lambda rows: MD.fit(with_class_weight(rows, "label", "weight"), model_type, "weight"), root)
    scored = materialize(scored, "fold-scores")  # the metrics and the choice of the best fold read them
    m = M.binary_metrics(scored, ["fold"], 0.5, "probability", "label")
    auc = M.roc_auc(M.score_table(scored, ["fold"], "probability", "label"), ["fold"])
    per = m.join(auc, "fold").select(
        "fold", (F.col("tp") + F.col("fn") + F.col("tn") + F.col("fp")).alias("rows"),
        (F.col("tp") + F.col("fn")).alias("positives"), "precision", "recall", "f1", "roc_auc",
    )
    # Six rows: the best-fold window is over the folds only.
    best = F.first("fold").over(
        Window.orderBy(F.desc("f1"), "fold").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    out = per.withColumn("is_best", F.col("fold") == best)
    best_fold = out.where("is_best").select("fold").first()[0]
    from txnrisk.plans.models import load

    best_model, _ = load(spark, f"{root}/fold={best_fold}")
    MD.save(spark, best_model, f"{root}/best", params={"fold": int(best_fold)})
    return out


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Top features of the weighted boosted-tree model by importance."""
    train, _ = _train_test(spark, data_dir)
    model = MD.fit(with_class_weight(train, "label", "weight"), "gbt", "weight")
    rows = spark.createDataFrame(MD.feature_importances(model), "feature string, importance double")
    ranked = rows.orderBy(F.desc("importance"), "feature").limit(top)
    return ranked.select(
        # A window over at most ``top`` rows.
        F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int").alias("rank"),
        "feature", "importance",
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a logistic model with its policy, load it in a fresh session, score test rows with both."""
    train, test = _train_test(spark, data_dir)
    model = MD.fit(train, "lr")
    path = f"{work_dir(spark, 'roundtrip')}/lr"
    MD.save(spark, model, path, 0.5, 0.2, params={"maxIter": 1000})
    before = MD.fraud_probability(model, test).select("txn_id", F.col("probability").alias("probability_before"))
    fresh = spark.newSession()
    loaded, policy = MD.load(fresh, path)
    after = MD.fraud_probability(loaded, test).select("txn_id", F.col("probability").alias("probability_after"))
    return before.join(after, "txn_id").select(
        "txn_id", "probability_before", "probability_after",
        F.lit(float(policy["decision_threshold"])).alias("decision_threshold"),
        F.lit(float(policy["review_threshold"])).alias("review_threshold"),
    )


class PositiveF1(Evaluator):
    """F1 of the fraud class from one aggregation; 0 when a fold has no fraud or no flag.

    MLlib's multiclass F1 is class-weighted, and its per-label form fails on a
    fold without the label.
    """

    def _evaluate(self, dataset: DataFrame) -> float:
        pred, y = F.col("prediction") == 1.0, F.col("label") == 1.0
        r = dataset.agg(
            F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"), F.count_if(~pred & y).alias("fn")
        ).first()
        den = 2 * r["tp"] + r["fp"] + r["fn"]
        return 0.0 if den == 0 else 2.0 * r["tp"] / den

    def isLargerBetter(self) -> bool:
        return True


def _f1_evaluator() -> Evaluator:
    return PositiveF1()


def _search(train: DataFrame, est: Estimator, grid: list, fold_col: str, num_folds: int,
            parallelism: int = 4) -> tuple[list[float], PipelineModel]:
    """Mean F1 of every setting over the folds 0 .. num_folds - 1, and the best setting fitted on all rows.

    Fills and codes don't depend on the setting, so the rows are prepared once per fold,
    from the other folds' rows only, and not once per setting.
    """
    evaluator = _f1_evaluator()

    def prepared(rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
        preparation = Pipeline(stages=MD.preparation_stages()).fit(rows)
        return preparation, preparation.transform(train).drop(*MD.FEATURES, "merchant_category", "gender").persist()

    scores = []
    with ThreadPoolExecutor(parallelism) as pool:
        for k in range(num_folds):
            _, ready = prepared(train.where(F.col(fold_col) != k))
            others, held_out = ready.where(F.col(fold_col) != k), ready.where(F.col(fold_col) == k)
            if others.isEmpty() or held_out.isEmpty():
                raise ValueError(f"fold {k} or all other folds have no rows")
            scores.append(list(pool.map(lambda setting: evaluator.evaluate(est.fit(others, setting).transform(held_out)), grid)))
            ready.unpersist()
    means = np.mean(scores, axis=0).tolist()
    preparation, ready = prepared(train)
    best = est.fit(ready, grid[means.index(max(means))])
    ready.unpersist()
    return means, PipelineModel([*preparation.stages, best])


def _grid_rows(spark: SparkSession, grid: list, means: list[float]) -> DataFrame:
    rows = []
    for i, (pm, score) in enumerate(zip(grid, means)):
        params = ", ".join(f"{p.name}={v}" for p, v in sorted(pm.items(), key=lambda kv: kv[0].name))
        rows.append((i, params, float(score)))
    df = spark.createDataFrame(rows, "setting int, params string, mean_f1 double")
    w = Window.orderBy(F.desc("mean_f1"), "setting")
    return df.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("is_best", F.col("rank") == 1)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of a decision-tree grid, ranked by mean six-fold F1; the best is refitted.

    Rows are class-weighted as in the other training jobs; the grid covers
    depth, impurity and the minimum weighted mass per node.
    """
    train, _ = _train_test(spark, data_dir)
    # Every setting and fold reads these rows: write them once.
    train = materialize(with_class_weight(train.withColumn("fold", F.col("fold").cast("int")), "label", "weight"),
                        "search-input")
    est = MD.classifier("decision_tree", "weight")
    grid = (ParamGridBuilder().addGrid(est.maxDepth, [6, 12]).addGrid(est.impurity, ["gini", "entropy"])
            .addGrid(est.minWeightFractionPerNode, [0.0, 0.02]).build())
    means, best = _search(train, est, grid, "fold", 6)
    path = f"{work_dir(spark, 'grid-search')}/best"
    MD.save(spark, best, path)
    return _grid_rows(spark, grid, means)


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 5, seed: int = MD.SEED) -> DataFrame:
    """Five of 243 boosted-tree settings by 3-fold F1 on undersampled training rows; best refitted.

    The positive-class weight is one of three weight columns, chosen per
    setting through ``weightCol``, so all settings and folds are fitted by a
    single parallel cross-validation.
    """
    from txnrisk.operators.sampling import undersample

    train, _ = _train_test(spark, data_dir)
    train = undersample(train, "label", 20, "txn_id", seed).withColumn("fold3", (F.col("fold") % 3).cast("int"))
    weights = {5.0: "w5", 10.0: "w10", 20.0: "w20"}
    train = train.withColumns(
        {name: F.when(F.col("label") == 1, F.lit(w)).otherwise(F.lit(1.0)) for w, name in weights.items()}
    )
    # Every setting and fold reads these rows: write them once.
    train = materialize(train, "search-input")
    est = MD.classifier("gbt", "w5")
    # Depth, step size, minimum rows per node, minimum gain and positive-class
    # weight: 3 values each, the 243-setting space of the training job.
    space = [
        (est.maxDepth, [4, 6, 8]),
        (est.stepSize, [0.05, 0.1, 0.2]),
        (est.minInstancesPerNode, [1, 5, 10]),
        (est.minInfoGain, [0.0, 0.1, 0.2]),
        (est.weightCol, list(weights.values())),
    ]
    combos = list(itertools.product(*[values for _, values in space]))
    picked = random.Random(seed).sample(combos, n_iter)
    grid = [{param: v for (param, _), v in zip(space, combo)} for combo in picked]
    means, best = _search(train, est, grid, "fold3", 3, parallelism=n_iter)
    MD.save(spark, best, f"{work_dir(spark, 'random-search')}/best")
    return _grid_rows(spark, grid, means)


#: What oversampling works on: amounts and counts as logarithms, all else as codes.
LOGS = {"amount_log": "amount", "velocity_last_24h_log": "velocity_last_24h", "city_population_log": "city_population"}
CODES = {"customer_age": (B.AGE_BINS, B.AGE_CODES), "transaction_hour": (B.HOUR_BINS, B.HOUR_CODES),
         "distance_to_merchant": (B.DISTANCE_BINS, B.DISTANCE_CODES)}
CODED = [*[f"{c}_binned" for c in CODES], "day_of_week", "is_weekend", "location_mismatch", "foreign_transaction"]
TEXT_CODES = ["merchant_category", "gender"]


def _coded_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Rows of each split as logarithms and codes, numbers filled from training medians."""
    rows = training_table(spark, data_dir)
    fill = FillImputer(inputCols=MD.NUMERIC_FEATURES, strategy="median_approx", emptyFill=0.0).fit(
        rows.where(F.col("split") == "train"))
    # Refunds of more than 1 have no logarithm and count as 0.
    logs = {log: F.coalesce(C.log1p_guarded(F.col(c)), F.lit(0.0)) for log, c in LOGS.items()}
    codes = {f"{c}_binned": B.ordinal_expr(B.bin_expr(c, bins), names).cast("double") for c, (bins, names) in CODES.items()}
    coded = fill.transform(rows).withColumns(logs | codes)
    coded = materialize(coded.select("txn_id", "split", "fold", *LOGS, *CODED, *TEXT_CODES, "label"), "coded-rows")
    return {split: coded.where(F.col("split") == split).drop("split") for split in ("train", "validation", "test")}


def oversample_smotenc(spark: SparkSession, data_dir: str, ratio: float = 0.1, seed: int = MD.SEED) -> DataFrame:
    """Training rows plus SMOTE-NC positives until positives are a tenth of negatives."""
    train = _coded_rows(spark, data_dir)["train"]
    return smote_nc(train, list(LOGS), [*CODED, *TEXT_CODES], "label", "txn_id", ratio, seed=seed).select(
        "txn_id", "synthetic", "label", *LOGS, *CODED, *TEXT_CODES)


def fit_weighted(rows: DataFrame) -> PipelineModel:
    """Boosted trees on coded rows, frauds weighted by negatives / positives."""
    return MD.fit(with_class_weight(rows, "label", "weight"), "gbt", "weight", [*LOGS, *CODED])


def fit_oversampled(rows: DataFrame, seed: int = MD.SEED) -> PipelineModel:
    """Boosted trees on coded rows plus the synthetic frauds made from these rows alone."""
    more = smote_nc(rows, list(LOGS), [*CODED, *TEXT_CODES], "label", "txn_id", seed=seed)
    return MD.fit(materialize(more, "oversampled"), "gbt", numeric=[*LOGS, *CODED])


def compare_imbalance(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Class weighting, SMOTE-NC, and SMOTE-NC with a validation-tuned threshold, on one test set and by cross-validation.

    Each training fold is oversampled on its own, so no synthetic row comes from or lies in the
    fold that is scored. ``cv_f1`` and ``cv_roc_auc`` are means over the folds.
    """
    rows = _coded_rows(spark, data_dir)
    train = rows["train"].withColumn("fold", F.pmod("fold", F.lit(folds)))
    root = work_dir(spark, "imbalance-folds")
    models, held_out = {}, {}
    for name, fit in (("class_weight", fit_weighted), ("smote_nc", fit_oversampled)):
        models[name] = fit(train)
        held_out[name] = materialize(fold_scores(train, fit, f"{root}/{name}", folds=folds), "fold-scores")
    validation = MD.fraud_probability(models["smote_nc"], rows["validation"]).withColumn("_g", F.lit(1))
    best = M.f1_sweep(validation, ["_g"], 100, "probability", "label").where("is_best").first()
    tuned = float(best["threshold"]) if best else 0.5
    parts = []
    for approach, name, t in (("class_weight", "class_weight", 0.5), ("smote_nc", "smote_nc", 0.5),
                              ("smote_nc_tuned", "smote_nc", tuned)):
        table = M.score_table(MD.fraud_probability(models[name], rows["test"]), [], "probability", "label")
        cv = M.score_table(held_out[name], ["fold"], "probability", "label")
        cv = M.table_metrics(cv, ["fold"], t).join(M.roc_auc(cv, ["fold"]), "fold").agg(
            F.avg("f1").alias("cv_f1"), F.avg("roc_auc").alias("cv_roc_auc"))
        # Three tables of one row each.
        parts.append(M.table_metrics(table, [], t).crossJoin(M.roc_auc(table, [])).crossJoin(cv).select(
            F.lit(approach).alias("approach"), F.lit(t).alias("threshold"), "tp", "fp", "fn", "tn",
            "precision", "recall", "f1", "roc_auc", "cv_f1", "cv_roc_auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Recurring training: a new model goes into service only if it beats the current one on the latest days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.jobs.pipelines import fit_on_past
from txnrisk.operators import metrics as M
from txnrisk.operators.history import DAY_SECONDS
from txnrisk.plans import models as MD
from txnrisk.plans.features import RAW_INPUTS, engineer_features
from txnrisk.plans.service import in_service, put_in_service, version_path
from txnrisk.session import configure, materialize, work_dir
from txnrisk.sources.tables import base_txns

RUN_DATES = (dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1))

_RUN = """run_date date, train_rows long, train_frauds long, holdout_rows long, holdout_frauds long, candidate_f1 double,
current_f1 double, candidate_auc double, promoted boolean, in_service date"""


def _trial(spark: SparkSession, rows: DataFrame, path: str) -> tuple[float, float | None]:
    """F1 at the saved model's own threshold, 0 when undefined, and AUC, None unless both classes occur."""
    model, policy = MD.load(spark, path)
    table = M.score_table(MD.fraud_probability(model, rows), [], "probability", "label")
    found = M.table_metrics(table, [], policy["decision_threshold"]).crossJoin(M.roc_auc(table, [])).first()
    return float(found["f1"] or 0.0), found["roc_auc"]


def retrain(spark: SparkSession, rows: DataFrame, run_date: dt.date, root: str, holdout_days: int = 14,
            target_precision: float = 0.70, seed: int = 42) -> tuple:
    """One run of the job over model-input ``rows`` with ``unix_time``; returns its report row.

    Sees only rows before ``run_date`` (midnight UTC). The last ``holdout_days`` are held out, the model and
    its threshold are fitted on the earlier rows. Every candidate is saved as a version under ``root``; the
    current model is loaded from there too. Without both classes to train on there is no candidate.
    """
    end = int(dt.datetime.combine(run_date, dt.time(), dt.timezone.utc).timestamp())
    start = end - holdout_days * DAY_SECONDS
    past = rows.where(F.col("unix_time") < start)
    held_out = rows.where((F.col("unix_time") >= start) & (F.col("unix_time") < end))
    sizes = [n for part in (past, held_out) for n in part.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()]
    current = in_service(spark, root)
    current_f1 = _trial(spark, held_out, version_path(root, current))[0] if current else None
    f1 = auc = None
    promoted = False
    if 0 < sizes[1] < sizes[0]:
        version = run_date.isoformat()
        model, decision, review = fit_on_past(past, target_precision, seed)
        MD.save(spark, model, version_path(root, version), decision, review, target_precision)
        f1, auc = _trial(spark, held_out, version_path(root, version))
        promoted = current is None or f1 > current_f1
        if promoted:
            put_in_service(spark, root, version)
            current = version
    return (run_date, *sizes, f1, current_f1, auc, promoted, dt.date.fromisoformat(current) if current else None)


def retrain_and_promote(spark: SparkSession, data_dir: str, run_dates: tuple[dt.date, ...] = RUN_DATES) -> DataFrame:
    """The recurring training job at each of ``run_dates``, one report row per run."""
    configure(spark)
    base = base_txns(spark, data_dir, *RAW_INPUTS)
    # Velocity looks backwards only, so features made once are those that each run would have seen.
    rows = MD.model_input(engineer_features(base)).where(F.col("label").isNotNull())
    rows = materialize(rows.join(base.where("unix_time IS NOT NULL").select("txn_id", "unix_time"), "txn_id"), "training-history")
    root = work_dir(spark, "retraining")
    return spark.createDataFrame([retrain(spark, rows, day, root) for day in run_dates], _RUN)

"""Preparation by a list of stages that the user composes.

A recipe is a list of ``(stage, columns)``. Every stage works on all rows and on the
values that the stage before it left. A finished run of a recipe is stored and used
again until a rebuild is forced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators import clean, outliers
from txnrisk.plans.stages import ColumnStandardScaler
from txnrisk.sources import files

Recipe = Sequence[tuple[str, Sequence[str]]]


def _log(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_log": C.log1p_guarded(F.col(c)) for c in cols})


#: median: missing becomes the smallest value that half of the present values do not exceed.
#: drop_missing: rows without a value go. log: adds ``<column>_log`` = ln(1 + x).
#: cap: values over 3 standard deviations from the mean take the nearer bound.
#: scale: distance from the mean in standard deviations.
STAGES: dict[str, Callable[[DataFrame, list[str]], DataFrame]] = {
    "median": clean.impute_median,
    "drop_missing": clean.drop_missing,
    "log": _log,
    "cap": lambda df, cols: outliers.cap_outliers(df, outliers.sigma_fences(df, cols, 3.0), cols),
    "scale": lambda df, cols: ColumnStandardScaler(inputCols=cols).fit(df).transform(df),
}


def prepare(df: DataFrame, recipe: Recipe) -> DataFrame:
    """``df`` after all stages; an unknown stage or column is an error before any work starts."""
    known = set(df.columns)
    for stage, cols in recipe:
        if stage not in STAGES:
            raise ValueError(f"unknown stage {stage!r}; expected one of {sorted(STAGES)}")
        if not cols or not known.issuperset(cols):
            raise ValueError(f"stage {stage!r} needs columns out of {sorted(known)}, not {list(cols)}")
        known |= {f"{c}_log" for c in cols} if stage == "log" else set()
    for stage, cols in recipe:
        df = STAGES[stage](df, list(cols))
    return df


def prepared_run(df: DataFrame, recipe: Recipe, root: str, run_id: str, force: bool = False) -> DataFrame:
    """The stored result of a recipe, built first if run ``run_id`` is missing or ``force`` is set.

    The missing values that are left at the end are counted per column in the same
    run of the table ``<root>-missing``.
    """
    spark, report = df.sparkSession, f"{root}-missing"
    # The report is written last, so a run without one was not finished.
    if force or run_id not in files.list_runs(spark, report):
        files.write_run(prepare(df, recipe), root, run_id, force=True)
        files.write_run(clean.missing_counts(spark.read.parquet(f"{root}/run_id={run_id}")), report, run_id, force=True)
    return spark.read.parquet(f"{root}/run_id={run_id}")

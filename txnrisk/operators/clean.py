"""Cleaning operators: casts, duplicate removal, missing-value handling.

Missing means null; for float columns also NaN; for text columns an empty
string (some operators also treat text that is empty after trimming as
missing and say so). Fill values are computed with one aggregation per
operator, never one job per column, and applied as a single projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType, StringType

from txnrisk.functions import columns as C
from txnrisk.session import materialize


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns by a name -> type map; a value that cannot be cast becomes null."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def count_copies(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct value of ``subset`` (all columns by default) with ``copies``.

    Grouping treats nulls as equal and NaN as equal, and combines map-side
    before the shuffle. The removed-row count is ``sum(copies - 1)``.
    """
    cols = list(subset) if subset is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def resent_groups(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Group rows that are equal in every column but ``key``.

    Returns the other columns plus ``kept_<key>`` (smallest key), ``rows`` and
    ``distinct_ids``.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(*others).agg(
        F.min(key).alias(f"kept_{key}"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("distinct_ids"),
    )


def drop_resent(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Keep one row per group of re-sent copies: the one with the smallest key."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(*others).agg(F.min(key).alias(key)).select(*df.columns)


def missing_text(c: str) -> Column:
    """Null or empty after trimming spaces."""
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def missing_any(df: DataFrame, c: str, trim_text: bool = True) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, StringType):
        return missing_text(c) if trim_text else (F.col(c).isNull() | (F.col(c) == ""))
    return C.is_missing(c, dtype)


def drop_missing(df: DataFrame, critical: Iterable[str] | None = None) -> DataFrame:
    """Drop rows missing any critical column (any column when none are named)."""
    cols = list(critical) if critical else df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | missing_any(df, c)
    return df.where(~cond)


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill nulls (and NaN in float columns) with constants; empty text is kept."""
    out = {}
    for c, v in values.items():
        dtype = df.schema[c].dataType
        if isinstance(dtype, (DoubleType, FloatType)):
            out[c] = F.when(F.col(c).isNull() | F.isnan(c), F.lit(v).cast(dtype)).otherwise(F.col(c))
        else:
            out[c] = F.coalesce(F.col(c), F.lit(v).cast(dtype))
    return df.withColumns(out)


def _present(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    return C.nan_to_null(c) if isinstance(dtype, (DoubleType, FloatType)) else F.col(c)


def _fill(df: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    """Replace missing values by the one-row ``stats`` (column ``_fill_<c>``), keeping types."""
    joined = df.crossJoin(F.broadcast(stats))
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        out[c] = F.coalesce(_present(df, c), F.col(f"_fill_{c}").cast(dtype))
    return joined.withColumns(out).drop(*[f"_fill_{c}" for c in cols])


def impute_mean(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Fill with the mean of present values; integer columns take it truncated."""
    cols = list(cols) if cols else [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)
    ]
    stats = df.agg(*[F.avg(_present(df, c)).alias(f"_fill_{c}") for c in cols])
    return _fill(df, stats, cols)


def impute_median(df: DataFrame, cols: Iterable[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Fill with the median, an observed value.

    ``exact`` is the discrete median from ``exact_quantiles`` (distributed,
    several shuffles); otherwise ``percentile_approx``, one aggregation with a
    rank error of at most n / ``accuracy``.
    """
    from txnrisk.operators.quantiles import exact_quantiles

    cols = list(cols)
    present = df.select(*[_present(df, c).alias(f"_v{i}") for i, c in enumerate(cols)])
    if exact:
        q = exact_quantiles(present, [f"_v{i}" for i in range(len(cols))], [0.5])
        stats = q.select(*[F.col(f"_v{i}__q0").alias(f"_fill_{c}") for i, c in enumerate(cols)])
    else:
        stats = present.agg(*[
            F.percentile_approx(f"_v{i}", 0.5, accuracy).alias(f"_fill_{c}") for i, c in enumerate(cols)
        ])
    return _fill(df, stats, cols)


def mode_values(df: DataFrame, cols: Iterable[str], trim_text: bool = True) -> DataFrame:
    """One row, ``_fill_<c>`` = most frequent present value, the smallest on ties.

    Each column is a distributed count per value followed by a bounded top-1,
    so a high-cardinality column never lands in one task.
    """
    result = None
    for c in cols:
        counts = (
            df.where(~missing_any(df, c, trim_text)).groupBy(c).count()
            .orderBy(F.desc("count"), F.asc(c)).limit(1)
            .select(F.col(c).alias(f"_fill_{c}"))
        )
        # An all-missing column yields no row; a one-row null keeps the cross join whole.
        one = df.sparkSession.range(1).join(counts, how="left").drop("id")
        result = one if result is None else result.crossJoin(one)
    return result


def impute_mode(df: DataFrame, cols: Iterable[str], trim_text: bool = True) -> DataFrame:
    """Fill missing values (null, NaN, or blank text) with the column's mode."""
    cols = list(cols)
    stats = mode_values(df, cols, trim_text)
    joined = df.crossJoin(F.broadcast(stats))
    out = {
        c: F.when(missing_any(df, c, trim_text), F.coalesce(F.col(f"_fill_{c}"), F.col(c))).otherwise(
            F.col(c)
        )
        for c in cols
    }
    return joined.withColumns(out).drop(*[f"_fill_{c}" for c in cols])


def impute_by_lookup(
    df: DataFrame,
    key: str,
    target: str,
    resolver: Callable[[DataFrame], DataFrame],
    missing: Column | None = None,
) -> DataFrame:
    """Fill a missing attribute from a key through a resolver called once per distinct key.

    ``resolver`` maps a frame of distinct keys (column ``key``) to a frame of
    ``key`` and ``_answer`` with at most one row per key. Only keys of rows that
    need a value are resolved; the answers are joined back, so row counts are
    preserved and present values are never changed.
    """
    need = F.coalesce(missing, F.lit(False)) if missing is not None else missing_text(target)
    keys = df.where(need & F.col(key).isNotNull()).select(key).distinct()
    answers = resolver(keys).select(key, "_answer").dropDuplicates([key])
    # Only rows without a value meet the answers; the others stay where they are.
    filled = df.where(need).join(answers, key, "left").withColumn(target, F.col("_answer")).select(*df.columns)
    return df.where(~need).unionByName(filled)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that jobs append to; empty before the first of them."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def resolver_calls(spark: SparkSession, store: str) -> DataFrame:
    """Every call made by :func:`function_resolver`: ``key``, ``status``, ``answer``, ``error``, ``called_at``."""
    return _stored(spark, store, "key string, status string, answer string, error string, called_at timestamp")


def function_resolver(function: Callable[[str], str | None], answers: Sequence[str], store: str,
                      key: str) -> Callable[[DataFrame], DataFrame]:
    """A resolver that calls ``function`` on the workers, once per key without a stored answer.

    Only values in ``answers`` are answers; any other return value makes the call
    ``invalid``, and an error makes it ``failed``. Neither stops the job or touches other
    keys, and both are called again by the next run. All calls are added to the table at
    ``store``, with the message of an error, before their answers are used.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name in batch["key"]:
                try:
                    answer = function(name)
                    found = answer in answers
                    rows.append((name, "answered" if found else "invalid", answer if found else None, None))
                except Exception as error:  # whatever a foreign function raises
                    rows.append((name, "failed", None, f"{type(error).__name__}: {error}"))
            yield pd.DataFrame(rows, columns=["key", "status", "answer", "error"])

    def resolve(keys: DataFrame) -> DataFrame:
        spark = keys.sparkSession
        known = materialize(resolver_calls(spark, store).where("status = 'answered'").select("key", "answer"), "known-answers")
        asked = keys.select(F.col(key).cast("string").alias("key")).distinct().join(known, "key", "left_anti")
        calls = materialize(asked.mapInPandas(call, "key string, status string, answer string, error string"), "resolver-calls")
        calls.withColumn("called_at", F.current_timestamp()).write.mode("append").parquet(store)
        return known.unionByName(calls.where("status = 'answered'").select("key", "answer")).select(
            F.col("key").alias(key), F.col("answer").alias("_answer"))

    return resolve


def table_resolver(table: DataFrame, table_key: str, table_value: str, key: str) -> Callable[[DataFrame], DataFrame]:
    """A resolver backed by a lookup table with one row per key."""

    def resolve(keys: DataFrame) -> DataFrame:
        answers = table.select(F.col(table_key).alias(key), F.col(table_value).alias("_answer"))
        return keys.join(answers, key, "inner")

    return resolve


def normalize_text_columns(df: DataFrame, category: str = "category", gender: str = "gender") -> DataFrame:
    return df.withColumns(
        {category: C.normalize_category(category), gender: C.normalize_gender(gender)}
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column and in total, type-aware, from one aggregation.

    Columns: ``column``, ``missing``, ``missing_pct``; the last row is
    ``__total__`` over rows x columns.
    """
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(C.is_missing(c, df.schema[c].dataType)).alias(f"m{i}") for i, c in enumerate(names)],
    )
    stacked = agg.select(
        "_rows",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(names)]
            )
        ).alias("s"),
    ).select("_rows", "s.column", "s.missing")
    per_col = stacked.select(
        "column", "missing", (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("missing_pct")
    )
    total = stacked.groupBy().agg(
        F.lit("__total__").alias("column"),
        F.sum("missing").alias("missing"),
        (F.lit(100.0) * F.sum("missing") / (F.first("_rows") * F.lit(len(names)))).alias("missing_pct"),
    )
    return per_col.unionByName(total)


def is_integral(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, IntegralType)

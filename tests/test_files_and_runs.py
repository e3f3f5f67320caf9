"""CSV fields with line breaks, and runs that broke off. All rows are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.jobs import io
from txnrisk.operators.ordering import with_sums_below
from txnrisk.sources.tables import RAW_TXN_SCHEMA


def _rows(spark):
    merchants = ["Shop\nin two lines", 'Said "yes",\r\n\n"no"', "plain", None]
    rows = [{"txn_id": i, "cc_num": 7, "merchant": m, "trans_num": "a", "amt": 1.5, "city": "x"} for i, m in enumerate(merchants)]
    return spark.createDataFrame([[r.get(f.name) for f in RAW_TXN_SCHEMA.fields] for r in rows], RAW_TXN_SCHEMA)


def test_line_breaks_in_fields_survive_csv(spark, tmp_path):
    rows = _rows(spark)
    rows.write.parquet(f"{tmp_path}/card_txns.parquet")
    back = io.ingest_raw_csv(spark, str(tmp_path)).orderBy("txn_id").collect()
    assert [r.merchant.replace("\r\n", "\n") if r.merchant else None for r in back] == [
        r.merchant.replace("\r\n", "\n") if r.merchant else None for r in rows.orderBy("txn_id").collect()]
    assert {r.city for r in back} == {"x"}
    assert {(r.format, r.rows, r.distinct_txn_ids) for r in io.scan_by_format(spark, str(tmp_path)).collect()} == {
        (f, 4, 4) for f in ("csv", "json", "parquet")}


def test_sums_below_equal_a_window_over_the_group(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 37 % 5000).alias("at"), (F.col("id") % 11).alias("v"))
    found = with_sums_below(rows.repartition(5), ["g"], "at", ["v"]).toPandas().sort_values(["g", "at"])
    by_group = found.groupby("g")["v"]
    assert (found["v_below"] == by_group.cumsum() - found["v"]).all() and (found["v_all"] == by_group.transform("sum")).all()


def test_rows_are_deduplicated_once_for_all_formats(spark, small_dir, monkeypatch):
    save, plans = io.IO.save, []

    def recorded(df, path, **options):
        plans.append(df._jdf.queryExecution().toString())
        save(df, path, **options)

    monkeypatch.setattr(io.IO, "save", recorded)
    assert io.sink_by_format(spark, small_dir).count() == len(plans) == 15
    assert not any("Deduplicate" in plan for plan in plans)

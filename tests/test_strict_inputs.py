"""Boundaries of the decoder, the metrics and the stored runs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from txnrisk.operators.metrics import roc_auc
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.sources.messages import decode_payloads, field


def test_only_one_json_object_is_accepted(spark):
    # Messages made up for this test.
    cases = {
        '{"amt": 1}': (True, False, "1"),
        "{'amt': 1}": (False, False, None),
        '{"amt": 1} trailing': (False, False, None),
        '{"amt": 1}, {"amt": 2}': (False, False, None),
        '{"timestamp": "t", "data": {"amt": 2}}': (True, True, "2"),
        '{"data": "{\\"amt\\": 3}", "amt": 4}': (True, False, "4"),
        "heartbeat": (False, False, None),
        "": (False, False, None),
    }
    rows = spark.createDataFrame([(v,) for v in [*cases, None]], "value string")
    got = decode_payloads(rows).select("value", "accepted", "wrapped", field(F.col("payload"), "amt")).collect()
    assert {r[0]: (bool(r[1]), bool(r[2]), r[3]) for r in got} == {**cases, None: (False, False, None)}


def test_a_fractional_id_is_no_whole_number(spark):
    payload = F.create_map(F.lit("a"), F.lit("12.7"), F.lit("b"), F.lit("12.0"))
    row = spark.range(1).select(*[field(payload, n, "bigint") for n in "ab"]).first()
    assert tuple(row) == (None, 12)


def test_auc_of_counts_whose_product_exceeds_a_long(spark):
    table = spark.createDataFrame(
        [(1, 4 * 10**9, 0, 4 * 10**12, 4 * 10**9, 4 * 10**12), (1, 0, 4 * 10**12, 0, 4 * 10**9, 4 * 10**12)],
        "g int, pos long, neg long, neg_below long, P long, N long")
    assert roc_auc(table, ["g"]).first()["roc_auc"] == 1.0


def test_quantiles_of_more_values_than_one_range_holds(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).cast("double").alias("x"))
    row = exact_quantiles(rows.repartition(9), ["x"], [0.25, 0.5, 1.0]).first()
    assert list(row) == list(np.sort(np.arange(5000.0))[[1249, 2499, 4999]])

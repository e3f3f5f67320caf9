"""Rank-error bounds of approximate quantiles, and laws of the message jobs."""

from __future__ import annotations

import json
import math

import duckdb

from txnrisk.jobs import cleaning, messages, profiling


def _rank_ok(con, path: str, col: str, value: float, q: float) -> bool:
    vals = f"SELECT CAST({col} AS DOUBLE) v FROM '{path}' WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))"
    n, lo, hi = con.execute(
        f"SELECT count(*), count(*) FILTER (WHERE v < {value!r}), count(*) FILTER (WHERE v <= {value!r}) FROM ({vals})"
    ).fetchall()[0]
    target = math.ceil(q * n)
    # The value occupies ranks lo + 1 .. hi; one of them must be within 1 % of n of the exact rank.
    return hi >= 1 and lo + 1 - 0.01 * n <= target <= hi + 0.01 * n


def test_approximate_quartiles_stay_within_one_percent(spark, sf_dir):
    con = duckdb.connect()
    path = f"{sf_dir}/card_txns.parquet"
    for r in profiling.numeric_profile_approx(spark, sf_dir).collect():
        for q, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert _rank_ok(con, path, r.column, v, q), (r.column, q, v)


def test_approximate_median_fill(spark, sf_dir):
    con = duckdb.connect()
    base = f"(SELECT * FROM '{sf_dir}/card_txns.parquet' QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"
    con.execute(f"CREATE VIEW b AS {base}")
    out = cleaning.impute_median_approx(spark, sf_dir)
    raw = {r[0]: (r[1], r[2]) for r in con.execute("SELECT txn_id, amt, city_pop FROM b").fetchall()}
    fills = {"amt": set(), "city_pop": set()}
    for r in out.collect():
        amt, pop = raw[r.txn_id]
        if amt is None or (isinstance(amt, float) and math.isnan(amt)):
            fills["amt"].add(r.amt)
        else:
            assert r.amt == amt
        if pop is None:
            fills["city_pop"].add(r.city_pop)
        else:
            assert r.city_pop == pop
    for col, vals in fills.items():
        assert len(vals) <= 1
        for v in vals:
            n, lo, hi = con.execute(
                f"SELECT count(*), count(*) FILTER (WHERE {col} < {v!r}), count(*) FILTER (WHERE {col} <= {v!r}) "
                f"FROM b WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))").fetchall()[0]
            target = math.ceil(0.5 * n)
            assert lo + 1 - 0.01 * n <= target <= hi + 0.01 * n


def test_published_messages_round_trip(spark, small_dir):
    out = messages.publish_transactions(spark, small_dir).collect()
    con = duckdb.connect()
    rows = {r[0]: r for r in con.execute(
        f"SELECT txn_id, cc_num, amt, category FROM '{small_dir}/card_txns.parquet' "
        "QUALIFY row_number() OVER (PARTITION BY txn_id) = 1").fetchall()}
    assert len(out) == len(rows)
    ids = set()
    for m in out:
        value = json.loads(m.value)
        data = value["data"]
        assert m.key == str(data["cc_num"])
        txn = rows[data["txn_id"]]
        amt = None if txn[2] is None or math.isnan(txn[2]) else txn[2]
        assert (data["cc_num"], data["amt"], data["category"]) == (txn[1], amt, txn[3])
        assert "is_fraud" not in data and "true_fraud_label" in data
        ids.add(data["event_id"])
    assert len(ids) == len(out)


def test_latency_trend_counts_each_decision_once(spark, sf_dir):
    trend = messages.decision_latency_trend(spark, sf_dir)
    total = sum(r.decisions for r in trend.collect())
    outcomes = sum(r.decisions for r in messages.live_decision_outcomes(spark, sf_dir).collect())
    assert total == outcomes

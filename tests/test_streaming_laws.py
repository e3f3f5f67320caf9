"""Streams against the batch definitions, across a stop and restart."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from txnrisk.streaming.velocity import SecondCounts, spans_of


def test_card_history_is_read_and_extended_once_per_micro_batch():
    class State:
        """Stands for the state store and counts the calls."""

        rows, calls = [(50, 2), (200, 1)], 0

        def getListState(self, *_):
            return self

        def get(self):
            self.calls += 1
            return iter(list(self.rows))

        def appendList(self, rows):
            self.calls += 1
            self.rows = self.rows + rows

    state, columns = State(), ["partition", "offset", "t", "_own"]
    processor = SecondCounts("t", 100, columns)
    processor.init(state)
    event = Row(*columns)
    arrived = [event(0, 3, 300, True), event(0, 1, 150, True), event(0, 2, 150, True), event(0, 4, 210, False)]
    found = [(r.offset, r.velocity_last_24h) for r in processor.handleInputRows((1, 0), iter(arrived), None)]
    assert found == [(1, 2), (2, 2), (3, 1)]
    assert sorted(state.rows) == [(50, 2), (150, 2), (200, 1), (210, 1), (300, 1)]
    assert state.calls == 2


def test_few_events_belong_to_the_state_of_two_spans(spark):
    window = 24
    placed = {r.t: r.spans for r in spark.range(-8 * window, 24 * window).select(
        F.col("id").alias("t"), spans_of(F.col("id"), window).alias("spans")).collect()}
    assert all(placed[t][0] in placed[s] for t in placed for s in range(t - window, t) if s in placed)
    assert sum(len(spans) for spans in placed.values()) < 1.2 * len(placed)

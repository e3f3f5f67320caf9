"""24-hour card velocity on a stream with keyed state.

Range windows are not available on streams, so the number of a card's events per second
is kept in a list state. Time is cut into spans of eight windows. An event is counted in its
own span, and also in the next one if a window of that span can reach back to it, so every
window lies within one span's state, and few events are sent to two states. A busy card is
thereby spread over many small states, and none is ever cut short: an event may come at any
later time. A micro-batch appends only the seconds that it touches, all in
one call, since every call to the state store has a price of its own.

In every micro-batch a card's new events are taken in (partition, offset) order.
For events that arrive in order the result equals the batch definition; a late
event is scored on the history already held, and earlier outputs are not revised.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

DAY = 86400
SPAN_WINDOWS = 8
VELOCITY = "velocity_last_24h"


class SecondCounts(StatefulProcessor):
    """Keeps a card's events per second of one span, and counts those in the window before each new event."""

    def __init__(self, time_col: str, window: int, columns: list[str]):
        self.time_col, self.window, self.columns = time_col, window, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getListState("events_per_second", "second bigint, events bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        events = sorted(rows, key=lambda r: (r["partition"], r["offset"]))
        result = Row(*self.columns, VELOCITY)
        if key[0] is None or events[0][self.time_col] is None:
            for row in events:
                yield result(*[row[c] for c in self.columns], None)
            return
        held = sorted(second for second, n in self.counts.get() for _ in range(n))
        for row in events:
            t = row[self.time_col]
            if row["_own"]:
                velocity = bisect.bisect_left(held, t) - bisect.bisect_left(held, t - self.window)
                yield result(*[row[c] for c in self.columns], velocity)
            bisect.insort(held, t)
        self.counts.appendList(list(Counter(row[self.time_col] for row in events).items()))

    def close(self) -> None:
        pass


def spans_of(second: Column, window: int) -> Column:
    """The spans whose state an event of this second belongs to, its own first."""
    length = window * SPAN_WINDOWS
    return F.sequence(F.floor(second / length), F.floor((second + window) / length))


def with_stream_velocity(events: DataFrame, card: str = "cc_num", time_col: str = "unix_time",
                         window: int = DAY) -> DataFrame:
    """``events`` plus ``velocity_last_24h`` from per-card state; null without a card or time.

    ``partition`` and ``offset`` give the order of arrival. Every other column
    passes through unchanged.
    """
    columns = [c for c in events.columns if c != VELOCITY]
    schema = StructType([f for f in events.schema.fields if f.name != VELOCITY] + [StructField(VELOCITY, LongType())])
    placed = F.when(F.col(card).isNotNull() & F.col(time_col).isNotNull(), spans_of(F.col(time_col), window))
    # Events without a card or time need no state; their offsets spread them over the tasks.
    placed = F.coalesce(placed, F.array(F.col("offset")))
    spread = events.select(*columns, F.posexplode(placed).alias("_copy", "_span")).withColumn("_own", F.col("_copy") == 0)
    return spread.groupBy(card, "_span").transformWithState(
        SecondCounts(time_col, window, columns), schema, "append", "none")

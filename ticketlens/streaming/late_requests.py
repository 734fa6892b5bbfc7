"""Late arrivals in the watched folder, counted in daily windows of creation time.

A request is late when another one in its file was created more than a day after it.
The stream keeps, per file, only requests of the last day before the file's newest one:
older ones are late already, newer ones may still become so. It appends changes of the
counts, which add up to the same totals however the files arrive.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DAY = 86_400_000_000  # in microseconds


def count_created(recent: dict[int, int], created: dict[int, int], late_after: int = DAY) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Adds requests (creation time to number) to a file's recent ones.

    Returns the requests that may still become late, and per day of creation the change
    of [requests, late requests]. Times are microseconds.
    """
    changes: defaultdict[int, list[int]] = defaultdict(lambda: [0, 0])
    for time, n in created.items():
        changes[time - time % DAY][0] += n
    waiting = Counter(recent) + Counter(created)
    newest = max(waiting, default=0)
    for time in [t for t in waiting if newest - t > late_after]:
        changes[time - time % DAY][1] += waiting.pop(time)
    return dict(waiting), dict(changes)


def _update(key: tuple[str], arrived: Iterator[pd.DataFrame], state: GroupState, keep_ms: int) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    recent = dict(zip(*state.get)) if state.exists else {}
    changes: defaultdict[int, list[int]] = defaultdict(lambda: [0, 0])
    latest = 0
    for frame in arrived:
        recent, found = count_created(recent, {int(t): int(n) for t, n in frame["created"].value_counts().items()})
        latest = max(latest, int(frame["arrived_ms"].max()))
        for day, (requests, late) in found.items():
            changes[day][0] += requests
            changes[day][1] += late
    state.update((list(recent), list(recent.values())))
    state.setTimeoutTimestamp(latest + keep_ms)
    yield pd.DataFrame([(key[0], day, *n) for day, n in changes.items()], columns=["source_file", "day", "requests", "late_requests"])


def stream_late_changes(stream: DataFrame, keep_hours: int = 24) -> DataFrame:
    """Changes of (requests, late_requests) per source_file and day, to be appended to a table.

    ``stream`` has source_file and created_date; rows without a creation time are left
    out, all others count, however old. A file's state goes ``keep_hours`` after its last
    rows arrived; the watermark follows arrival, not creation, so it drops no row.
    """
    rows = stream.where("created_date is not null").select(
        "source_file", F.unix_micros("created_date").alias("created"), F.current_timestamp().alias("arrived")
    )
    timed = rows.withWatermark("arrived", "0 seconds").withColumn("arrived_ms", F.unix_millis("arrived"))
    changes = timed.groupBy("source_file").applyInPandasWithState(
        lambda key, arrived, state: _update(key, arrived, state, keep_hours * 3_600_000),
        "source_file string, day long, requests long, late_requests long",
        "times array<long>, requests array<long>", "append", GroupStateTimeout.EventTimeTimeout,
    )
    return changes.select("source_file", F.timestamp_micros("day").alias("window_start"), "requests", "late_requests")


def late_requests(changes: DataFrame) -> DataFrame:
    """Requests and late ones per file and day of creation, from the appended changes."""
    return changes.groupBy("source_file", "window_start").agg(
        F.sum("requests").alias("requests"), F.sum("late_requests").alias("late_requests")
    )

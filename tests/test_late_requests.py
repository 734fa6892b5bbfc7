"""Late arrivals: the counts don't depend on how files and their parts arrive."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from tests.test_streaming import write_file
from ticketlens.streaming import late_requests as LT
from ticketlens.streaming import requests as ST


def brute_force(files):
    out = Counter()
    for name, times in files.items():
        for t in times:
            day = t.replace(hour=0, minute=0, second=0, microsecond=0)
            out[name, day, "all"] += 1
            out[name, day, "late"] += any(u - t > timedelta(hours=24) for u in times)
    return {(n, d): (out[n, d, "all"], out[n, d, "late"]) for n, d, _ in out}


def test_files_one_by_one_and_all_at_once(spark, tmp_path):
    start = datetime(2025, 1, 5, 9, 30)
    rng = random.Random(3)
    # Made-up files; b holds two rows exactly a day apart, the second file one very old request.
    files = {
        "a.csv": [datetime(2025, 1, 1, 10), datetime(2025, 1, 3, 9), datetime(2025, 1, 3, 10, 30)],
        "b.csv": [start, start + timedelta(hours=24), start + timedelta(hours=24), datetime(1999, 5, 1)],
        "c.csv": [start + timedelta(minutes=rng.randrange(6000)) for _ in range(80)],
    }

    def add(folder, name):
        stamps = [t.strftime("%Y-%m-%dT%H:%M:%S.000") for t in files[name]] + ["not a date", None]
        write_file(str(folder), name, [[str(i), "k", s, "A", "p", "t", "B", "1", "2"] for i, s in enumerate(stamps)])

    def run(folder, out):
        stream = ST.stream_requests(spark, str(folder), max_files=10)
        ST.stream_append(LT.stream_late_changes(stream), str(out), f"{out}-checkpoint")
        found = LT.late_requests(spark.read.parquet(str(out))).collect()
        return {(r.source_file, r.window_start.replace(tzinfo=None)): (r.requests, r.late_requests) for r in found}

    for name in files:
        add(tmp_path / "steps", name)
        stepwise = run(tmp_path / "steps", tmp_path / "out1")
        add(tmp_path / "once", name)
    assert stepwise == run(tmp_path / "once", tmp_path / "out2") == brute_force(files)


def test_parts_of_a_file_add_up():
    rng = random.Random(4)
    times = [datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=rng.randrange(9000)) for _ in range(300)]
    micros = [int(t.timestamp()) * 1_000_000 for t in times]
    recent, total = {}, Counter()
    for at in range(0, 300, 23):
        recent, changes = LT.count_created(recent, Counter(micros[at : at + 23]))
        assert max(recent) - min(recent) <= LT.DAY
        for day, (requests, late) in changes.items():
            total[day, "all"] += requests
            total[day, "late"] += late
    assert sum(n for (_, kind), n in total.items() if kind == "all") == 300
    assert sum(n for (_, kind), n in total.items() if kind == "late") == sum(max(micros) - m > LT.DAY for m in micros)

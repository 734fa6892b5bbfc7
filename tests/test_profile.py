import datetime as dt

from ticketlens.operators import profile as R
from ticketlens.operators.terms import term_lift, term_spikes


def test_medians(spark):
    df = spark.createDataFrame([("a", float(h)) for h in (1, 2, 3, 4)] + [("b", 5.0)], "g string, h double")
    low = {r.g: r.m for r in R.lower_median(df, ["g"], "h", "m").collect()}
    mid = {r.g: r.m for r in R.interpolated_median(df, ["g"], "h", "m").collect()}
    assert low == {"a": 2.0, "b": 5.0}
    assert mid == {"a": 2.5, "b": 5.0}


def test_median_with_repeated_values(spark):
    df = spark.createDataFrame([("a", float(h)) for h in (1, 1, 1, 9, 9)], "g string, h double")
    assert R.lower_median(df, ["g"], "h", "m").first().m == 1.0
    assert R.interpolated_median(df, ["g"], "h", "m").first().m == 1.0


def test_term_lift_floor_after_totals(spark):
    rows = [("x", ["rare"] + ["common"] * 5), ("y", ["common"] * 5 + ["other"] * 6)]
    df = spark.createDataFrame(rows, "g string, tokens array<string>")
    out = {(r.grp, r.term): r for r in term_lift(df, "g", min_count=5, n=10).collect()}
    assert ("x", "rare") not in out
    total, c_x, c_common = 17, 6, 10
    assert abs(out[("x", "common")].lift - (5 / c_x) / (c_common / total)) < 1e-12
    assert out[("y", "other")].rnk == 1


def test_term_lift_null_group_is_a_group(spark):
    rows = [(None, ["alpha"] * 5), ("y", ["beta"] * 5)]
    df = spark.createDataFrame(rows, "g string, tokens array<string>")
    groups = {r.grp for r in term_lift(df, "g", min_count=5, n=3).collect()}
    assert groups == {None, "y"}


def test_term_spikes_std_rules(spark):
    t = dt.datetime(2024, 6, 1)
    rows = [(t, ["solo"])] * 3
    for back in (40, 80, 120):
        rows += [(t - dt.timedelta(days=back), ["flat"])] * 2
    rows += [(t, ["flat"])] * 2
    df = spark.createDataFrame(rows, "created_date timestamp, tokens array<string>")
    out = {r.term: r for r in term_spikes(df, window_days=30, z_threshold=-100, min_recent_count=1).collect()}
    assert out["solo"].hist_std == 1.0
    assert abs(out["solo"].z - 0.0) < 1e-12
    assert "flat" not in out


def test_area_volume_flags(spark):
    df = spark.createDataFrame([("B",), ("A",), ("A",), ("C",), ("C",)], "area string")
    out = {r.area: r for r in R.area_volume(df).collect()}
    assert out["A"].is_highest and not out["C"].is_highest
    assert out["B"].is_lowest and out["A"].total == 5


def test_canonicalization_report_counts_null(spark):
    rows = [("x", "X"), ("X", "X"), (None, None), ("y", "Y")]
    df = spark.createDataFrame(rows, "problem string, label_canonical string")
    out = R.canonicalization_report(df, n=5).collect()
    assert [r.raw_label for r in out] == ["X", "x", "y", None]
    assert [r.canonical_label for r in out] == ["X", "Y", None, None]
    assert out[3].canonical_count is None
    assert {r.distinct_raw for r in out} == {4}
    assert {r.distinct_canonical for r in out} == {3}
    assert out[-1].raw_label is None
    assert out[0].canonical_label == "X" and out[0].canonical_count == 2


def test_token_stats(spark):
    df = spark.createDataFrame([(["a"],), ([],), (["a", "b", "c"],)], "tokens array<string>")
    r = R.token_stats(df).first()
    assert (r.rows, r.empty_rows, r.min_tokens, r.max_tokens) == (3, 1, 0, 3)
    assert abs(r.empty_pct - 100 / 3) < 1e-12 and abs(r.mean_tokens - 4 / 3) < 1e-12


def test_latest_requests_ties_by_key_desc(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("1", t, "a", "x", "b"), ("2", t, "a", "x", "b"), ("3", t - dt.timedelta(1), "a", "x", "b")]
    df = spark.createDataFrame(rows, "unique_key string, created_date timestamp, problem string, problem_detail string, borough string")
    assert [r.unique_key for r in R.latest_requests(df, 2).collect()] == ["2", "1"]


def test_medians_match_plain_definition(spark):
    import random

    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c", None):
        n = rng.randint(1, 60)
        rows += [(g, rng.choice([0.0, -1.5, 1e-4, 3.0, 3.0, 250.0, rng.uniform(-50, 5000)])) for _ in range(n)]
    rows += [("d", None), ("d", 2.0)]
    df = spark.createDataFrame(rows, "g string, h double")
    low = {r.g: r.m for r in R.lower_median(df, ["g"], "h", "m").collect()}
    mid = {r.g: r.m for r in R.interpolated_median(df, ["g"], "h", "m").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        assert low[g] == vals[(n + 1) // 2 - 1 if n % 2 else n // 2 - 1]
        assert mid[g] == (vals[(n + 1) // 2 - 1] + vals[n // 2]) / 2

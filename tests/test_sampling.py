from pyspark.sql import functions as F

from ticketlens.operators import sampling as S


def labeled(spark, n=2000):
    rows = [(str(i), ("A" if i % 3 else "B") if i % 17 else None, ["t"]) for i in range(n)]
    rows += [("dup", "A", ["t"]), ("dup", "A", ["u"])]
    return spark.createDataFrame(rows, "unique_key string, label_canonical string, tokens array<string>")


def test_stratified_split_disjoint_and_null_labels_train(spark):
    df = labeled(spark)
    train, test = S.stratified_split(df, 0.2, seed=7)
    tk = {r[0] for r in train.select("unique_key").collect()}
    sk = {r[0] for r in test.select("unique_key").collect()}
    assert not tk & sk
    nulls = {r[0] for r in df.where(F.col("label_canonical").isNull()).select("unique_key").collect()}
    assert nulls <= tk
    singles = {str(i) for i in range(2000)}
    assert singles <= tk | sk
    n_b = df.where("label_canonical = 'B'").count()
    got = test.where("label_canonical = 'B'").count()
    assert abs(got - 0.2 * n_b) <= 4 * (0.16 * n_b) ** 0.5 + 1


def test_split_is_repeatable_and_partition_independent(spark):
    df = labeled(spark)
    a = sorted(r[0] for r in S.random_split(df, (0.8, 0.2), 42)[1].collect())
    b = sorted(r[0] for r in S.random_split(df.repartition(7), (0.8, 0.2), 42)[1].collect())
    assert a == b


def test_random_split_complete(spark):
    df = labeled(spark)
    train, test = S.random_split(df, (0.8, 0.2), 42)
    assert train.count() + test.count() == df.count()
    assert abs(test.count() - 0.2 * df.count()) <= 4 * (0.16 * df.count()) ** 0.5 + 1


def test_stratified_sample_never_draws_null_labels(spark):
    df = labeled(spark)
    out = S.stratified_sample(df, 500, seed=3)
    assert out.where(F.col("label_canonical").isNull()).count() == 0
    assert S.stratified_sample(df, 10**6).count() == df.where(F.col("label_canonical").isNotNull()).count()


def test_capped_sample_bounds(spark):
    df = labeled(spark)
    out = S.capped_sample(df, 300, seed=1)
    n = out.count()
    assert 300 - 4 * 300**0.5 <= n <= 300
    assert S.capped_sample(df, 10**6).count() == df.count()


def test_exact_stratified_sample_counts(spark):
    rows = [(str(i), "A" if i < 700 else ("B" if i < 950 else "C"), "text") for i in range(1000)]
    df = spark.createDataFrame(rows, "unique_key string, label_canonical string, problem_detail string")
    out = S.exact_stratified_sample(df, 101, seed=5)
    counts = {r[0]: r[1] for r in out.groupBy("label_canonical").count().collect()}
    f = 101 / 1000
    assert counts == {"A": round(f * 700), "B": round(f * 250), "C": round(f * 50)}
    assert out.select("unique_key").distinct().count() == out.count()


def test_copies_of_a_row_are_drawn_independently(spark):
    df = spark.range(20000).selectExpr("cast(id % 50 as string) as unique_key", "'a' as label_canonical")
    left, right = S.random_split(df, (0.5, 0.5), seed=3)
    assert left.count() + right.count() == 20000
    assert left.distinct().count() == right.distinct().count() == 50
    sample = S.capped_sample(df, 5000, seed=3)
    assert sample.count() == 5000
    shares = [r["count"] for r in sample.groupBy("unique_key").count().collect()]
    assert len(shares) == 50 and 50 < min(shares) and max(shares) < 150


def test_only_repeated_rows_are_grouped_for_their_draws(spark, monkeypatch):
    rows = [(str(i), "A", ["t", str(i)]) for i in range(500)] + [("twice", "A", ["t"])] * 2 + [(None, None, None)] * 3
    df = spark.createDataFrame(rows, "unique_key string, label_canonical string, tokens array<string>")
    grouped, group = [], type(df).groupBy

    def watched(self, *cols):
        if len(cols) == 3:
            grouped.append(self.count())
        return group(self, *cols)

    def drawn():
        return sorted(map(repr, S._draw(df, 1).collect()))

    monkeypatch.setattr(type(df), "groupBy", watched)
    found = drawn()
    assert grouped == [5] and len(found) == 505
    monkeypatch.setattr(S, "MAX_REPEATED", 1)
    assert drawn() == found and grouped == [5, 505]

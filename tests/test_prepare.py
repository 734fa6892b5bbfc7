import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ticketlens.operators import prepare as P
from ticketlens.sources.store import materialize, read_stored, write_by_year


def raw_feed(spark):
    rows = [
        ("1", "2021-02-30T10:00:00.000", None, "A", "x", "00501", "NORTHBANK", "41.1", "-72.1"),
        ("2", "1899-12-31T23:59:59.000", "1900-01-01T00:00:00.000", "B", "y", "00501", "eastmoor", "0", "unknown"),
        ("3", "10/06/2013 11:22:44 PM", "N/A", "C", "z", "N/A", None, None, ""),
    ]
    schema = "unique_key string, created_date string, closed_date string, agency string, complaint_type string, incident_zip string, borough string, latitude string, longitude string"
    return spark.createDataFrame(rows, schema)


def test_normalize_columns_parses_and_pads(spark):
    df = P.normalize_columns(raw_feed(spark))
    assert df.columns == list(P.REQUEST_COLUMNS)
    rows = {r.unique_key: r for r in df.collect()}
    assert rows["1"].created_date is None
    assert rows["2"].created_date == dt.datetime(1899, 12, 31, 23, 59, 59)
    assert rows["3"].created_date == dt.datetime(2013, 10, 6, 23, 22, 44)
    assert rows["3"].closed_date is None
    assert rows["2"].incident_zip == "00501"
    assert rows["2"].latitude == 0.0 and rows["2"].longitude is None
    assert rows["1"].problem == "x"
    assert rows["1"].location_type is None
    assert dict(df.dtypes)["location_type"] == "string"


def test_pre_1900_dates_round_trip_by_year(spark):
    df = P.with_year(P.normalize_columns(raw_feed(spark)))
    path = tempfile.mkdtemp(prefix="tl-test-") + "/requests"
    write_by_year(df, path)
    back = read_stored(spark, path, P.STORED_REQUEST_SCHEMA)
    got = sorted((r.unique_key, r.created_date, r.year) for r in back.collect())
    want = sorted((r.unique_key, r.created_date, r.year) for r in df.collect())
    assert got == want


def test_materialize_reuses_complete_table(spark):
    path = tempfile.mkdtemp(prefix="tl-test-") + "/t"
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "a")

    assert materialize(spark, build, path, 5, ["a"]).count() == 5
    assert materialize(spark, build, path, 5, ["a"]).count() == 5
    assert len(calls) == 1
    materialize(spark, build, path, 6, ["a"])
    assert len(calls) == 2


def test_resolution_hours_drops_invalid_durations(spark):
    t0 = dt.datetime(2022, 1, 1)
    rows = [
        ("open", t0, None),
        ("zero", t0, t0),
        ("negative", t0, t0 - dt.timedelta(hours=1)),
        ("cap", t0, t0 + dt.timedelta(hours=8760)),
        ("ok", t0, t0 + dt.timedelta(hours=2, seconds=1, microseconds=900000)),
    ]
    df = spark.createDataFrame(rows, "unique_key string, created_date timestamp, closed_date timestamp")
    out = P.resolution_hours(df).collect()
    assert [r.unique_key for r in out] == ["ok"]
    assert abs(out[0].resolution_hours - (7201 / 3600)) < 1e-12


def test_normalize_area(spark):
    df = spark.createDataFrame([("HARBORSIDE",), ("harborside",), ("HARBORSIDE ",), ("Unspecified",), (None,)], "borough string")
    assert [r.area for r in P.normalize_area(df).collect()] == ["Harborside", "Harborside"]


def test_temporal_features_sunday_is_one(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 13, 5),)], "created_date timestamp")
    r = P.temporal_features(df).first()
    assert (r.hour_of_day, r.day_of_week) == (13.0, 1.0)


def test_geojson_districts_read_into_vertices(spark):
    import json
    import os

    from ticketlens.sources.districts import district_vertices, read_geojson_districts

    # a made-up feature collection: one polygon with a hole and one two-part multipolygon
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"boro_cd": 101}, "geometry": {"type": "Polygon", "coordinates": [
                [[0, 0], [4, 0], [4, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 1]]]}},
            {"type": "Feature", "properties": {"boro_cd": 102}, "geometry": {"type": "MultiPolygon", "coordinates": [
                [[[10, 0], [11, 0], [11, 1], [10, 0]]], [[[20, 0], [21, 0], [21, 1], [20, 0]]]]}},
        ],
    }
    folder = tempfile.mkdtemp(prefix="tl-geo-")
    path = os.path.join(folder, "districts.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    table = read_geojson_districts(spark, path)
    got = {r.boro_cd: r for r in table.collect()}
    assert got["101"].geometry_type == "Polygon" and len(got["101"].coordinates) == 1
    assert len(got["101"].coordinates[0]) == 2 and len(got["102"].coordinates) == 2
    verts = district_vertices(table).where("boro_cd = '102' AND part = 1").orderBy("vertex").collect()
    assert [(v.lon, v.lat) for v in verts] == [(20.0, 0.0), (21.0, 0.0), (21.0, 1.0), (20.0, 0.0)]


def test_load_pages_from_csv_pages_keeps_strings(spark):
    import os

    from pyspark.sql import functions as F

    from ticketlens.sources.feeds import load_pages

    folder = tempfile.mkdtemp(prefix="tl-pages-")
    # two made-up extract pages with a header each
    pages = [
        "unique_key,status,incident_zip,borough\n10,Closed,00501,EASTMOOR\n9,Closed,02134,\n11,Open,00001,X\n",
        "unique_key,status,incident_zip,borough\n100,Closed,00999,NORTHBANK\n9,Closed,02134,A\n",
    ]
    for i, text in enumerate(pages):
        with open(os.path.join(folder, f"page_{i}.csv"), "w") as fh:
            fh.write(text)
    out = load_pages(
        spark, folder, 3, where=F.col("status") == "Closed", select=["unique_key", "incident_zip", "borough"], fmt="csv"
    ).collect()
    assert [(r.unique_key, r.incident_zip, r.borough) for r in out] == [("9", "02134", None), ("9", "02134", "A"), ("10", "00501", "EASTMOOR")]
    assert all(isinstance(r.unique_key, str) for r in out)


def test_suggest_lemmas_matches_plain_rules(spark):
    import re as _re

    from ticketlens.operators.prepare import suggest_lemmas

    texts = [["leaks", "leak", "branches", "branch", "bodies", "body", "glass", "bus", "buses"],
             ["rats", "cats", "boxes", "box", "leaks", "walls"]]
    known = spark.createDataFrame([("walls", "wall")], "token string, lemma string")
    df = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    got = {(r.token, r.lemma, r.occurrences) for r in suggest_lemmas(df, known=known).collect()}

    vocab = {}
    for t in texts:
        for w in t:
            vocab[w] = vocab.get(w, 0) + 1

    def stem(w):
        if _re.fullmatch("[a-z]{2,}ies", w):
            return w[:-3] + "y"
        if _re.fullmatch("[a-z]{2,}(s|x|z|ch|sh)es", w):
            return w[:-2]
        if _re.fullmatch("[a-z]{2,}[^s]s", w):
            return w[:-1]
        return None

    want = {(w, stem(w), n) for w, n in vocab.items() if stem(w) in vocab and w != "walls"}
    assert got == want
    assert ("leaks", "leak", 2) in got and ("glass", None, 1) not in got

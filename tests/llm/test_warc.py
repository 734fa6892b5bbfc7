import gzip
import hashlib
import io

import pytest

from ticketlens.llm import warc
from ticketlens.llm.warc import read_archives, read_records, record_bytes, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_pages_round_trip(spark):
    long, other = "é<p>" * 60_000, "b" * 100
    html = [None, "", "small", "small", long, other, other, long, "c" * 99, "c" * 99, other]
    pages = [(10 - i, f"http://a.example/{i}\r\nX: y" if i else None, h, "x") for i, h in enumerate(html)] + [(None, "u", "d" * 200, "x")]
    first = {}
    for page, _, h, _ in pages:
        if page is not None and len((h or "").encode()) >= 100:
            first[h] = min(page, first.get(h, page))
    folder, archives = write_archives(spark, spark.createDataFrame(pages, SCHEMA).repartition(3))
    found = {r.page_id: r for r in read_archives(folder, archives).collect()}
    assert len(found) == len(pages)
    for page, _, h, _ in pages:
        payload, r = (h or "").encode(), found[page]
        target = first.get(h) if page is not None and first.get(h) != page else None
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if target is None else ("revisit", target))
        assert r.payload == (payload if target is None else None)


def test_each_record_is_a_member_and_damage_is_found(monkeypatch):
    monkeypatch.setattr(warc, "_PIECE", 7)
    records = [record_bytes(i, "u", b"x" * i * 50, None, "2020-01-01T00:00:00Z", 6) for i in range(5)]
    assert all(gzip.decompress(r).startswith(b"WARC/1.1\r\n") for r in records)
    assert [len(r.payload) for r in read_records(io.BytesIO(b"".join(records)))] == [0, 50, 100, 150, 200]
    plain = gzip.decompress(records[1])
    for damaged in (plain.replace(b"xx", b"xy", 1), plain[:-5], plain.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(gzip.compress(damaged))))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(records[1][:-9])))


def test_empty_table(spark):
    assert read_archives(*write_archives(spark, spark.createDataFrame([], SCHEMA))).count() == 0

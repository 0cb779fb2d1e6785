import gzip
import hashlib
import os
import random
import zlib

import pytest

from marquee.llm import web_archive
from marquee.llm.web_archive import MAGIC, read_archive, record_bytes, write_archive


def pages():
    rng = random.Random(12)
    long = ["<p>" + "".join(rng.choices("abcdé <>&", k=n)) for n in (1000, 1500, 70000)]
    html = [None, "", "short", "short", "é" * 499 + "a", "é" * 500, "é" * 500] + long * 3 + long[:1] * 20
    html.append(bytes(rng.choices(range(256), k=300000)).decode("latin-1"))
    return [(i * 7 - 20, None if i == 3 else f"http://a.example/{i} x\r\n", h) for i, h in enumerate(html)]


@pytest.mark.parametrize("split, few", [("128m", 1_000_000), ("40000", 0)])
def test_round_trip_in_any_byte_ranges(spark, tmp_path, monkeypatch, split, few):
    monkeypatch.setattr(web_archive, "BROADCAST_ROWS", few)
    rows = pages()
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'mine' as digest")
    write_archive(df.repartition(3), str(tmp_path / "archive"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = {r["record_id"]: r for r in read_archive(spark, str(tmp_path / "archive")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), got[f"<urn:page:{page_id}>"]
        holder = max(p for p, _, h in rows if h == html) if len(data) >= 1000 else page_id
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        if holder == page_id:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"<urn:page:{holder}>", None)
    for f in (tmp_path / "archive").glob("part-*"):
        assert gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") >= (1 if f.stat().st_size else 0)


def stored(record: bytes) -> bytes:
    """The record as a gzip member without compression, so that bytes of the payload stand in the file."""
    plain = gzip.decompress(record)
    pack = zlib.compressobj(0, zlib.DEFLATED, 31)
    return pack.compress(plain) + pack.flush()


def test_gzip_starts_within_records_are_no_records(spark, tmp_path):
    rng = random.Random(13)
    payloads = []
    for _ in range(40):
        parts = [os.urandom(rng.randint(0, 300)) for _ in range(8)]
        payloads.append((MAGIC + b"\0").join(parts) + MAGIC)
    data = b"".join(stored(record_bytes(i, "u", p, None, "2000-01-01T00:00:00Z")) for i, p in enumerate(payloads))
    (tmp_path / "crafted").write_bytes(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        rows = read_archive(spark, str(tmp_path / "crafted")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(bytes(r["payload"]) for r in rows) == sorted(payloads)


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0

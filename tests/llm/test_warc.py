import gzip
import struct

import pytest
import zstandard

from ledgertax.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string"


def written(spark, folder, rows, **options):
    return warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), str(folder), **options)


def test_pages_come_back_whole_and_copies_become_revisits(spark, tmp_path):
    long = "<p>ä long page</p>\r\n\r\n" * 100_000
    rows = [(i, f"http://host/{i}", f"<html><body>page {i} " + "of many alike " * 20, None) for i in range(600)]
    rows += [(1000, None, long, "x"), (1001, "http://a b/\r\nWARC-Type: none", long, "x"), (1002, "u", None, "x"), (1003, "u", "", "x"), (None, "u", "", "x")]
    rows += [(2000, "u", "same", None)] * 2 + [(1999, "u", "same", None)]
    archives = written(spark, tmp_path, rows)
    assert sum(a.records for a in archives.collect()) == len(rows)
    back = warc.read_archives(archives).withColumn("id", warc.page_id("record_id")).withColumn("of", warc.page_id("refers_to")).collect()
    assert not [r for r in back if r.fault]
    html = {i: (h or "").encode() for i, _, h, _ in rows}
    first = {}
    for i, h in html.items():
        if i is not None:
            first[h] = min(first.get(h, i), i)
    want = [(i, "response" if i is None or first[html[i]] == i else "revisit") for i, *_ in rows]
    assert sorted(((r.id, r.record_type) for r in back), key=str) == sorted(want, key=str)
    for r in back:
        text = html[r.id]
        assert (r.payload_bytes, r.payload_digest) == (len(text), warc.payload_digest(text))
        assert (r.payload, r.of) == ((text, None) if r.record_type == "response" else (None, first[text]))
    assert {r.target_uri for r in back if r.id in (1000, 1001)} == {"urn:page:1000", "http://a%20b/%0D%0AWARC-Type:%20none"}
    assert sorted(r.archive.removeprefix("file:") for r in warc.archives_in(spark, str(tmp_path)).collect()) == sorted(a.archive for a in archives.collect())


def test_small_payloads_may_stay_responses_and_no_pages_give_no_records(spark, tmp_path):
    rows = [(1, "u", "ab", None), (2, "u", "ab", None), (3, "u", "abc", None), (4, "u", "abc", None)]
    back = warc.read_archives(written(spark, tmp_path / "some", rows, min_bytes=3)).collect()
    assert sorted((r.record_id[-2], r.record_type) for r in back) == [("1", "response"), ("2", "response"), ("3", "response"), ("4", "revisit")]
    assert warc.read_archives(written(spark, tmp_path / "none", [])).collect() == []


def archive(spark, path, content):
    path.write_bytes(content)
    return warc.read_archives(spark.createDataFrame([(str(path),)], "archive string"), with_payload=False).orderBy("position").collect()


def test_archives_of_others_and_damaged_ones(spark, tmp_path):
    # Made-up records, some of them broken on purpose.
    good = warc._record(7, "http://x/", b"text", None, False, "2025-01-01T00:00:00Z")
    samples = [good.replace(b"text", b"text number %d, " % i * 9) for i in range(500)]
    dictionary = zstandard.train_dictionary(4096, samples, k=64, d=8)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress
    packed = zstandard.compress(dictionary.as_bytes())  # dictionaries may be compressed themselves
    lead = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed
    bad = [good.replace(b"text\r", b"texts\r"), good.replace(b"\r\n\r\ntext", b"\r\n\r\ntest"), b"GET / HTTP/1.1\r\n\r\n", good.replace(b"WARC-Date", b"X-Date")]
    rows = archive(spark, tmp_path / "a.warc.zst", lead + frame(good) + b"".join(map(frame, bad)) + struct.pack("<II", 0x184D2A50, 3) + b"xyz" + frame(good))
    assert [bool(r.fault) for r in rows] == [False, True, True, True, True, False]
    assert [word in r.fault for word, r in zip(("Content-Length", "digest", "no WARC header", "warc-date"), rows[1:])] == [True] * 4
    assert rows[0].position == len(lead) and rows[0].payload_bytes == 4 and rows[0].payload is None

    cut = archive(spark, tmp_path / "b.warc.zst", zstandard.compress(good) + zstandard.compress(good)[:-5])
    assert sorted((r.record_id, "cut off" in (r.fault or "")) for r in cut if r.record_id) == [("<urn:page:7>", False)] and len(cut) == 2
    (other,) = archive(spark, tmp_path / "c.warc.zst", gzip.compress(good))
    assert "not readable" in other.fault

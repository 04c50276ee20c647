import io

import pytest
from pyspark.sql import functions as F

from cinelytics.llm import warc
from cinelytics.llm.scratch import scratch_folder


def test_archive_round_trip_with_and_without_dictionary():
    for n in (0, 1, 3, 400):
        payloads = [f"<p>page {k} with a common beginning {k * k}</p>".encode() * (k % 7) for k in range(n)]
        out = io.BytesIO()
        warc.write_archive(out, [warc.record(f"urn:page:{k}", f"http://x/{k}\n", p) for k, p in enumerate(payloads)])
        back = list(warc.read_archive(io.BytesIO(out.getvalue())))
        assert [content for _, content in back] == payloads
        assert [h["warc-target-uri"] for h, _ in back] == [f"http://x/{k}%0A" for k in range(n)]
    assert out.getvalue()[:4] == (0x184D2A5D).to_bytes(4, "little")
    with pytest.raises(warc.BrokenRecord):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-5])))


def test_broken_records_are_refused():
    good = warc.record("urn:page:1", "http://x", b"content")
    assert warc.parse_record(good)[1] == b"content"
    for old, new in ((b"WARC/1.1", b"HTTP/1.1"), (b"Length: 7", b"Length: 8"), (b"Length: 7", b"Length: x"),
                     (b"WARC-Date", b"Date"), (b"content\r", b"Content\r"), (b"WARC-Type: ", b"WARC-Type ")):
        with pytest.raises(warc.BrokenRecord):
            warc.parse_record(good.replace(old, new))


def test_pages_with_equal_content_become_revisits(spark):
    rows = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c d", None), (4, "u", ""), (5, "u", "é" * 9),
            (6, "http://f", "same"), (None, "n", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' digest")
    back = {r.page_id: r for r in warc.read_pages(warc.write_pages(pages, scratch_folder(spark, "t"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in back.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
        6: ("response", None), None: ("response", None)}
    assert back[5].payload.decode() == "é" * 9 and back[1].payload is None
    assert back[1].payload_digest == back[6].payload_digest == warc.payload_digest(b"same")
    large = warc.read_pages(warc.write_pages(pages, scratch_folder(spark, "t"), least_bytes=4))
    assert large.filter("record_type = 'revisit'").count() == 2
    assert warc.read_pages(warc.write_pages(pages.limit(0), scratch_folder(spark, "t"))).count() == 0


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(40).selectExpr("id as page_id", "'http://x' as url", "cast(id as string) as html").repartition(20)
    archives = warc.write_pages(pages, scratch_folder(spark, "t"))
    read = warc.read_pages(archives)
    assert archives.count() > 4 and read.select(F.spark_partition_id()).distinct().count() > 4
    assert sorted(r.page_id for r in read.collect()) == list(range(40))
    assert warc._address("s3a://bucket/a") == "s3://bucket/a" and warc._address("file:/tmp/a") == "file:///tmp/a"

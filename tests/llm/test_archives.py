"""Pages written to WARC files and read back, with made-up pages."""

import io

import zstandard
from pyspark.sql import functions as F

from spokeshop.llm import archives
from spokeshop.session import run_folder

PAGES = [
    (1, "http://a.example/1", "<p>één</p>", "x"), (2, None, "<p>één</p>", "x"), (3, "http://a.example/\r\nX: y z", "", "x"), (4, "", None, "x"),
    (5, "http://a.example/5", "\r\n\r\nWARC/1.1\r\n" * 500, "x"), (None, "http://a.example/6", "<p>één</p>", "x"), (None, "u", "alone", "x"),
    (7, "u", "twice", "x"), (7, "u", "twice", "x"),
]


def test_every_page_comes_back_from_its_frame(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string").repartition(2)
    folder = run_folder(spark, "test-archives")
    index = archives.write_archives(pages, folder, frame_bytes=900, file_bytes=300)
    rows = archives.read_records(index).withColumn("page", archives.page_key("record_id")).withColumn("same", archives.page_key("refers_to")).collect()
    found = {(r.page, r.record_type, r.same, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in rows}
    long = PAGES[4][2]
    assert len(rows) == len(PAGES) and found == {
        ("1", "revisit", "2", 12, None), ("2", "response", None, 12, "<p>één</p>"), (None, "revisit", "2", 12, None),
        ("3", "revisit", "4", 0, None), ("4", "response", None, 0, ""), ("5", "response", None, len(long), long),
        (None, "response", None, 5, "alone"), ("7", "response", None, 5, "twice"),
    }
    assert {r.target_uri for r in rows if r.page == "3"} == {"http://a.example/%0D%0AX:%20y%20z"}
    # Some records alone, and an empty table.
    assert [bytes(r.payload) for r in archives.read_records(index.filter(F.col("record_id") == "<urn:x-page:5>")).collect()] == [long.encode()]
    assert archives.read_records(archives.write_archives(pages.limit(0))).count() == 0


def test_other_tools_can_read_the_files(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string").coalesce(1)
    index = archives.write_archives(pages, run_folder(spark, "test-archives"), frame_bytes=900)
    file, = {r.file for r in index.collect()}
    store, path = archives.file_system(file)
    with store.open_input_file(path) as f:
        raw = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    at = records = 0
    while at < len(raw):
        end = raw.index(b"\r\n\r\n", at)
        assert raw.startswith(b"WARC/1.1\r\n", at)
        at = end + 8 + int(raw[at:end].rpartition(b"Content-Length: ")[2])
        records += 1
    assert records == len(PAGES) + 1 and len(archives.seek_table(file)) > 1

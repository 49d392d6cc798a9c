"""Archives give every page back, and records of one transaction come together."""

import base64
import hashlib

from tickforge.llm import web_archive

PAGES = "page_id long, url string, html string, charset string"


def _expected(rows):
    """By plain Python: payload size and digest, and the smallest id among equal payloads."""
    first = {}
    for page_id, _, html, _ in rows:
        first[html or ""] = min(first.get(html or "", page_id), page_id)
    return sorted((page_id, len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                   *(("response", None) if first[html or ""] == page_id else ("revisit", first[html or ""])))
                  for page_id, _, html, _ in rows)


def test_pages_survive_the_round_trip(spark, tmp_path):
    # A made-up archive inside a page, and pages that end in or consist of what separates records.
    inner = "<p>x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\nWARC/1.0\r\nbroken"
    texts = ["<p>é</p>", None, "", "same", "same", inner, inner + "\nWARC/1.", "\r\n\r\n", "\nWARC/1.", "ends in lines\r\n\r\n", "x" * 300_000,
             "\x00\x01", "same"]
    rows = [(40 - i, f"https://a.example/{i} b\n?q#f" if i % 3 else None, text, "clash") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, PAGES).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(tuple(r) for r in web_archive.archived_pages(spark, str(tmp_path)).collect())
    assert got == _expected(rows)


def test_payloads_come_back_byte_for_byte_in_split_files(spark, tmp_path):
    rows = [(i, f"http://b.example/{i}", f"line {i}\nWARC/1.1\r\n\r\n" * (i % 7), "x") for i in range(400)]
    web_archive.write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), f"{tmp_path}/a", least_bytes=1_000_000, compression="none")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        captures = web_archive.assemble(web_archive.read_records(spark, f"{tmp_path}/a")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.response.target_uri: bytes(r.response.payload).decode() for r in captures} == {r[1]: r[2] for r in rows}
    assert len(captures) == 400 and all(r.request.http_head.startswith("GET /") for r in captures)
    assert {bytes(r.metadata.payload).decode() for r in captures} == {f"page: {i}\r\n" for i in range(400)}


def test_repeated_and_missing_ids_and_an_empty_table(spark, tmp_path):
    rows = [(1, "u", "a", ""), (1, "u", "a", ""), (None, "v", "a", ""), (None, None, None, None)]
    web_archive.write_archives(spark.createDataFrame(rows, PAGES), f"{tmp_path}/a")
    records = web_archive.read_records(spark, f"{tmp_path}/a")
    assert sorted(r.record_type for r in records.where("record_type in ('response', 'revisit')").collect()) == \
        ["response", "response", "response", "revisit"]
    assert web_archive.assemble(records).count() == 4
    spark.createDataFrame([], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert web_archive.archived_pages(spark, str(tmp_path)).count() == 0


def test_records_are_joined_whichever_names_the_other(spark):
    def record(record_id, kind, *names):
        return record_id, kind, list(names), "u", None, None, "", bytearray(b"")
    schema = ("record_id string, record_type string, concurrent_to array<string>, target_uri string, refers_to string, "
              "stated_digest string, http_head string, payload binary")
    rows = [record("r1", "response", "q1"), record("q1", "request"), record("m1", "metadata", "q1", "r1"),
            record("r2", "response"), record("q2", "request", "r2"), record("q3", "request", "gone"), record("i", "warcinfo")]
    got = {r.capture_id: tuple(part and part.record_id for part in (r.response, r.request, r.metadata))
           for r in web_archive.assemble(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"r1": ("r1", "q1", "m1"), "r2": ("r2", "q2", None), "gone": (None, "q3", None)}


def test_archives_are_parsed_once(spark, tmp_path):
    """Bringing transactions together works on stored records without the measured payloads."""
    rows = [(1, "http://c.example/", "text" * 50_000, "x"), (2, None, "text" * 50_000, "x"), (3, None, "other", "x")]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    pages = web_archive.archived_pages(spark, str(tmp_path))
    assert pages.inputFiles() and all(file.endswith(".parquet") for file in pages.inputFiles())
    assert sorted(tuple(r) for r in pages.collect()) == _expected(rows)

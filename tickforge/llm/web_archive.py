"""Web pages as WARC archives, and archives as captures.

A capture is written as three records: the request, the response and its
metadata, the first and last naming the response in ``WARC-Concurrent-To``. A
page whose payload was archived before is written as a revisit, without it.
Reading goes the other way: the archives are cut into records by their stated
lengths, and the records of one transaction are joined into one nested row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import read, shuffle_files_removed, stored, text_or_empty
from tickforge.session import new_run_dir

# Each record starts with its version on a line of its own. A payload may hold such a line too.
RECORD_START = "\nWARC/1."
LINE, BLANK_LINE = "\r\n", "\r\n\r\n"
CAPTURES = ("response", "revisit", "resource")
# Digits of a number in base 32 as Spark writes them, and as digests do.
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives state it."""
    # Ten hexadecimal digits are eight digits in base 32. As an array's element, the payload is hashed once for all four parts.
    return F.element_at(F.transform(F.array(F.sha1(payload)), lambda hexadecimal: F.translate(F.concat(*[
        F.lpad(F.conv(F.substring(hexadecimal, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]), *BASE32_DIGITS)), 1)


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *headers: Column) -> Column:
    """One record without the blank line that ends it; headers that are null are left out."""
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.concat(F.lit("WARC-Date: "), date), *headers,
             F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(BLANK_LINE), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write each page as a request, a response or revisit, and a metadata record, into WARC files below ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored,
    and a null ``html`` is an empty payload. Of pages with equal payloads of
    ``least_bytes`` or more, the one with the smallest ``page_id`` is the
    response that the others revisit; smaller payloads are always written.
    Repeated rows are separate captures with the same ids. A page without an id
    is never the one that others refer to. White space in an address becomes
    ``%20``, as a header is one line. An empty table gives archives without records.
    Files are compressed whole; with ``compression="none"`` several tasks can read one.
    """
    pages = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), text_or_empty("html").alias("html"))
    pages = pages.withColumn("key", F.sha2("html", 256))
    # A payload that very many pages share is one small row here; Spark splits its pages over several tasks in the join.
    repeated = (pages.where(F.octet_length("html") >= least_bytes).groupBy(F.col("key").alias("first_key"))
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"))
    known = pages.join(repeated, F.col("key") == F.col("first_key"), "left")

    def urn(page: str, kind: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("unknown")), F.lit(f":{kind}>"))

    revisit = F.expr("first_id IS NOT NULL AND NOT page_id <=> first_id")
    address = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    capture = F.concat(F.lit("WARC-Concurrent-To: "), urn("page_id", "response"))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                      F.octet_length("html"), F.lit(BLANK_LINE), F.when(revisit, "").otherwise(F.col("html")))
    resource = F.regexp_extract("url", r"^\w+://([^/?#]*)([^#]*)", 2)
    asked = F.concat(F.lit("GET "), F.coalesce(F.nullif(resource, F.lit("")), F.lit("/")), F.lit(f" HTTP/1.1{LINE}Host: "),
                     F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit("")), F.lit(BLANK_LINE))
    records = F.array(
        _record("request", urn("page_id", "request"), "application/http; msgtype=request",
                F.coalesce(asked, F.lit(f"GET / HTTP/1.1{BLANK_LINE}")), address, capture),
        _record(F.when(revisit, "revisit").otherwise("response"), urn("page_id", "response"),
                "application/http; msgtype=response", answer, address,
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("html"))),
                F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first_id", "response"))),
                F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _record("metadata", urn("page_id", "metadata"), "application/warc-fields",
                F.concat(F.lit("page: "), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")), F.lit(LINE)),
                address, capture))
    with shuffle_files_removed(pages.sparkSession):
        # A column of its own lets Spark work out once what the records and their headers share.
        known.select(records.alias("records")).select(F.explode("records")).write.option("lineSep", BLANK_LINE).option("compression", compression).text(path)


def _header(head: str, name: str) -> Column:
    """A header's value, null where it is missing."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*$", 1), F.lit(""))


def _after_blank_line(text: str, head: str) -> Column:
    """The bytes after the first blank line, where ``head`` is what stands before it."""
    return F.substring(F.col(text).cast("binary"), F.octet_length(head) + len(BLANK_LINE) + 1,
                       F.octet_length(text))


def _rejoined(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole records from a file's pieces in order: each takes as many as its stated length needs."""
    file, held, size, stated = None, [], 0, 0
    for batch in pieces:
        found = []
        for path, piece, stated_size in zip(batch.path, batch.piece, batch.stated_size):
            if path == file and size < stated:
                held.append(piece)
                size += len(RECORD_START) + len(piece)
                continue
            if held:
                found.append(RECORD_START.encode().join(held))
            file, held, size, stated = path, [piece], len(piece), stated_size
        yield pd.DataFrame({"record": found}, dtype=object)
    if held:
        yield pd.DataFrame({"record": [RECORD_START.encode().join(held)]}, dtype=object)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files below ``path``, in no order.

    Returns ``record_id``, ``record_type``, ``concurrent_to`` (a list), ``target_uri``,
    ``refers_to``, ``stated_digest`` and the block as bytes, in ``http_head`` and
    ``payload`` where it is an HTTP message. Tasks stream through files, or parts of
    uncompressed ones, and hold single records. Payloads may hold anything, whole
    archives included: a file with a piece that ends before its stated length is put
    together again in file order. A record cut off at the end of a file is returned
    as far as it goes.
    """
    pieces = (spark.read.option("lineSep", RECORD_START).text(path)
              .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block_start"),
                      F.monotonically_increasing_id().alias("place"))
              .withColumn("head", F.substring_index("value", BLANK_LINE, 1))
              .withColumn("stated_size", F.octet_length("head") + len(BLANK_LINE)
                          + F.coalesce(_header("head", "Content-Length").try_cast("long"), F.lit(0))))
    # The blank line after a record loses its last byte to the next one's start.
    # Stored first, so that Spark knows that there are few such files or none, and leaves the others where they are.
    torn = stored(pieces.where(F.octet_length("value") < F.col("stated_size")).select(F.col("path").alias("torn_path")).distinct(),
                  "torn_files")
    in_torn = F.col("path") == F.col("torn_path")
    whole = pieces.join(torn, in_torn, "left_anti").select(F.col("value").cast("binary").alias("record"))
    ordered = (pieces.join(torn, in_torn, "left_semi").repartition("path").sortWithinPartitions("path", "block_start", "place")
               .select("path", F.col("value").cast("binary").alias("piece"), "stated_size"))
    records = whole.unionByName(ordered.mapInPandas(_rejoined, "record binary"))
    return _parsed(records)


def _parsed(records: DataFrame) -> DataFrame:
    text = records.select(F.col("record").cast("string").alias("record"))
    text = text.withColumn("head", F.substring_index("record", BLANK_LINE, 1))
    length = _header("head", "Content-Length").try_cast("int")
    block = F.substring(_after_blank_line("record", "head"), F.lit(1), length)
    parts = (text.where(length.isNotNull())
             .select("head", block.cast("string").alias("block"),
                     F.coalesce(_header("head", "Content-Type"), F.lit("")).startswith("application/http").alias("is_http"))
             .withColumn("http_head", F.when(F.col("is_http"), F.substring_index("block", BLANK_LINE, 1))))
    return parts.select(
        _header("head", "WARC-Record-ID").alias("record_id"), F.lower(_header("head", "WARC-Type")).alias("record_type"),
        F.regexp_extract_all("head", F.lit(r"(?im)^WARC-Concurrent-To:\s*(<[^>\r\n]*>)"), F.lit(1)).alias("concurrent_to"),
        _header("head", "WARC-Target-URI").alias("target_uri"), _header("head", "WARC-Refers-To").alias("refers_to"),
        _header("head", "WARC-Payload-Digest").alias("stated_digest"), "http_head",
        F.when(F.col("is_http"), _after_blank_line("block", "http_head")).otherwise(F.col("block").cast("binary")).alias("payload"))


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture, from the records of ``read_records``.

    Records belong together when either names the other in
    ``WARC-Concurrent-To``. Returns ``capture_id`` (the id of the response) with
    ``response``, ``request`` and ``metadata``, each null where there is no such
    record; of several requests or metadata records of a capture, one stays: the last
    by id. Requests and metadata whose response is missing have
    rows of their own, and responses that share an id keep theirs. Records of
    other types are left out.
    """
    names = {"response": F.col("record_type").isin(*CAPTURES), "other": F.col("record_type").isin("request", "metadata")}
    responses = records.where(names["response"])
    others = records.where(names["other"]).select("record_id", "record_type", "concurrent_to", "target_uri", "payload", "http_head")
    named = (others.select(F.col("record_id").alias("member"), F.explode("concurrent_to").alias("capture"))
             .unionByName(responses.select(F.explode("concurrent_to").alias("member"), F.col("record_id").alias("capture"))))
    links = (named.join(responses.select(F.col("record_id").alias("capture")), "capture", "left_semi")
             .groupBy("member").agg(F.min("capture").alias("linked_to")))
    content = F.struct("record_id", "target_uri", "http_head", "payload")
    grouped = (others.join(links, F.col("record_id") == F.col("member"), "left")
               .groupBy(F.coalesce("linked_to", F.element_at("concurrent_to", 1), "record_id").alias("other_id"))
               .agg(*[F.max(F.when(F.col("record_type") == kind, content)).alias(kind) for kind in ("request", "metadata")]))
    response = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    return (responses.select(F.col("record_id").alias("response_id"), response.alias("response"))
            .join(grouped, F.col("response_id") == F.col("other_id"), "full")
            .select(F.coalesce("response_id", "other_id").alias("capture_id"), "response", "request", "metadata"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive gives it back: size and digest of its payload, and the page that it revisits."""
    path = new_run_dir(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), path)
    records = read_records(spark, path)
    revisit = F.col("record_type") == "revisit"
    # A revisit has no payload; its headers state the length and digest of the full one.
    records = (records.withColumn("payload_bytes", F.when(revisit, _header("http_head", "Content-Length").cast("long"))
                                  .otherwise(F.octet_length("payload").cast("long")))
               .withColumn("payload_digest", F.when(revisit, F.substring_index("stated_digest", ":", -1))
                           .otherwise(base32_sha1(F.col("payload")))))
    # Bringing transactions together takes several passes. Measured payloads are dropped first, and what is left is
    # stored, so that the archives are parsed once.
    records = stored(records.withColumn("payload", F.when(~F.col("record_type").isin(*CAPTURES), F.col("payload"))), "archive_records")

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"urn:page:(-?\d+):", 1).try_cast("long")

    return (assemble(records).where("response IS NOT NULL")
            .select(F.regexp_extract(F.col("metadata.payload").cast("string"), r"page: (-?\d+)", 1).try_cast("long").alias("page_id"),
                    "response.payload_bytes", "response.payload_digest", "response.record_type",
                    page("response.refers_to").alias("refers_to")))

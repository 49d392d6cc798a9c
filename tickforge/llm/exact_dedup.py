"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Every sender (the rows one task wrote) sorts its distinct fingerprints and
sends each owner of a hash range one compressed packet. The owner answers with
a bitmap of the fingerprints that other senders hold too. Only texts whose
fingerprint is among the marked ones are then shuffled, and grouped byte for byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import golomb
from tickforge.llm.tables import SPACE_CLASS, read, stored, text_or_empty, with_keys

# Places in the bitmap by which tasks tell texts that may have a copy: 32 MB in all, sent to each executor.
BITMAP_PLACES = 1 << 28
# Hash ranges per shuffle partition, so that partitions get even shares.
OWNERS_PER_PARTITION = 4


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text), f"{SPACE_CLASS}+", " ")


def _fingerprints(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)


def _owner_of(prints: np.ndarray, owners: int) -> np.ndarray:
    return ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)


def _packets(digests: DataFrame, owners: int) -> DataFrame:
    """Per sender and owner, the sender's distinct fingerprints in that range."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        prints = np.unique(_fingerprints(frame.digest))
        owner = _owner_of(prints, owners)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        return pd.DataFrame([(frame.sender.iloc[0], owner[start], golomb.encode(part)) for start, part
                             in zip([0, *cuts], np.split(prints, cuts))], columns=["sender", "owner", "code"])

    return digests.groupBy("sender").applyInPandas(pack, "sender long, owner int, code binary")


def _bitmaps(packets: DataFrame) -> DataFrame:
    """Per packet, one bit per fingerprint: does another sender hold it?

    A sender sends a fingerprint once, however many rows share it, so an owner
    gets at most one entry per sender of a very common text.
    """
    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [golomb.decode(code) for code in frame.code]
        prints, counts = np.unique(np.concatenate(parts), return_counts=True)
        common = prints[counts > 1]
        return pd.DataFrame({"sender": frame.sender, "owner": frame.owner,
                             "bits": [np.packbits(np.isin(part, common)).tobytes() for part in parts]})

    return packets.groupBy("owner").applyInPandas(answer, "sender long, owner int, bits binary")


def _mark(digests: DataFrame, bitmaps: DataFrame, owners: int) -> DataFrame:
    """The senders' rows with ``suspect``: the fingerprint occurs in another row."""
    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        prints, place, counts = np.unique(_fingerprints(rows.digest), return_inverse=True, return_counts=True)
        sent = np.unique(_owner_of(prints, owners), return_counts=True)[1]
        bits = answers.sort_values("owner").bits
        shared = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n)
                                 for b, n in zip(bits, sent)]).astype(bool)
        return rows.assign(suspect=(shared | (counts > 1))[place])[["doc_id", "digest", "suspect"]]

    return (digests.groupBy("sender").cogroup(bitmaps.groupBy("sender"))
            .applyInPandas(mark, "doc_id long, digest binary, suspect boolean"))


def _with_possible_copy(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``digest`` may be among those of ``suspects``, without a shuffle.

    Each digest has one place in a bitmap of fixed size, so a few others pass too, and more the more suspects there are.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(BITMAP_PLACES)) + 1
    bitmaps = (suspects.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("bucket"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns))


def duplicate_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its equal texts stays.

    ``docs`` needs ``doc_id`` and the text column; others are ignored. Texts
    are equal when identical after each run of white space became one space.
    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    A null text equals an empty one. A row without ``doc_id`` never wins over
    one with an id. Repeated rows, with one id and one text, count in
    ``group_size`` and are all marked as kept. An empty table gives no rows.
    """
    owners = OWNERS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", normalised(text).alias("normal"))
    digests = stored(docs.select(F.spark_partition_id().cast("long").alias("sender"), "doc_id",
                                 F.unhex(F.sha2("normal", 256)).alias("digest")), "fingerprints")
    marked = stored(_mark(digests, _bitmaps(_packets(digests, owners)), owners), "marked_fingerprints")

    fingerprinted = docs.withColumn("digest", F.unhex(F.sha2("normal", 256)))
    classes = (_with_possible_copy(fingerprinted, marked.where("suspect"))
               .groupBy("normal").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select(F.unhex(F.sha2("normal", 256)).alias("class_digest"), "keep_id", "group_size"))
    return (marked.join(classes, F.expr("suspect AND digest = class_digest"), "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.lower(F.hex("digest")).alias("text_sha256"))
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest ``doc_id``.

    All columns stay. Of repeated rows that share the id and the text, one stays.
    """
    keepers = (duplicate_classes(docs, text).where("kept")
               .select(F.col("doc_id").alias("keeper_id"), F.col("text_sha256").alias("keeper_text")).distinct())
    rows = with_keys(docs, doc_id=F.col("doc_id"), text_sha256=F.sha2(normalised(text), 256))
    return (rows.join(keepers, F.col("doc_id").eqNullSafe(F.col("keeper_id"))
                      & (F.col("text_sha256") == F.col("keeper_text")), "left_semi")
            .dropDuplicates(["doc_id", "text_sha256"]).select("row.*"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return duplicate_classes(read(spark, tables_dir, "documents"))

"""Removing passages of 50 bytes or more that an earlier document holds.

Texts are cut into short pieces so that equal 50-byte strings, wherever they
stand, lie in pieces with the same anchor: the smallest hash among the 16-byte
strings inside. Most anchors stand in one document only, so the first pass compares
anchors alone, and only pieces whose anchor several documents hold are cut.
These meet by anchor, each distinct one once, and are searched for equal
strings there. Every document then gets back what its pieces share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.tables import read, stored, text_or_empty

LENGTH = 50
ANCHOR = 16
# A string of 50 bytes has 35 anchors to choose from, so only repetitive text has longer runs.
MOST = LENGTH - ANCHOR + 1
ROWS_AT_ONCE = 50_000
# Rows without an id come after all others.
LAST = (1 << 63) - 1
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 7, dtype=np.uint64) | np.uint64(1)
_REMAINDER = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType())])
# One bit for each 50-byte string of a piece that a document before this one holds.
_HELD_BEFORE = """aggregate(transform(holders, (holder, i) -> if(holder < coalesce(doc_id, {last}), shiftleft(1L, i), 0L)),
                            0L, (bits, bit) -> bits | bit)""".format(last=LAST)


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _mixed(sums: np.ndarray) -> np.ndarray:
    return (sums ^ (sums >> np.uint64(32))) * _FACTORS[-1]


def _anchors(data: bytes) -> np.ndarray:
    """The smallest hash among the ``ANCHOR``-byte strings inside each 50-byte string."""
    words = _words(data)
    smallest = _mixed(_mixed(words[:-8] * _FACTORS[0]) + words[8:] * _FACTORS[1])
    width = 1
    while width < MOST:
        step = min(width, MOST - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return smallest.view(np.int64)


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each text has 50-byte strings with one anchor in a row, and how many, ``MOST`` at a time.

    ``place`` is the start times 64 plus the number of strings.
    """
    found, waiting = [], 0
    for frame in frames:
        for doc, version, text in zip(frame.doc_id.astype("Int64"), frame.version, frame.text):
            data = text.encode()
            if len(data) < LENGTH:
                continue
            anchors = _anchors(data)
            starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
            sizes = np.diff(starts, append=len(anchors))
            if sizes.max() > MOST:
                parts = -(-sizes // MOST)
                passed = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * MOST
                starts, sizes = np.repeat(starts, parts) + passed, np.minimum(np.repeat(sizes, parts) - passed, MOST)
            found.append((doc, version, anchors[starts], starts * 64 + sizes))
            waiting += len(starts)
            if waiting >= ROWS_AT_ONCE:
                yield _table(found)
                found, waiting = [], 0
    if found:
        yield _table(found)


def _table(found: list[tuple]) -> pd.DataFrame:
    docs, versions, anchors, places = zip(*found)
    counts = [len(part) for part in places]
    return pd.DataFrame({"doc_id": pd.array(docs, "Int64").repeat(counts), "version": np.repeat(versions, counts),
                         "anchor": np.concatenate(anchors), "place": np.concatenate(places)})


def _equal_strings(data: bytes, positions: np.ndarray) -> np.ndarray:
    """A number for the 50 bytes from each position on; equal strings have equal numbers."""
    words = _words(data)
    offsets = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    hashes = np.zeros(len(positions), np.uint64)
    for offset, factor in zip(offsets, _FACTORS):
        hashes = _mixed(hashes + words[positions + offset] * factor)
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    example = positions[first][group]
    if all((words[positions + offset] == words[example + offset]).all() for offset in offsets):
        return group
    # Two different strings share a hash: compare the strings themselves.
    return np.unique(np.array([data[i:i + LENGTH] for i in positions], f"V{LENGTH}"), return_inverse=True)[1]


def _first_holders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every 50-byte string of the pieces, the smallest document holding it.

    Rows come sorted by anchor, and a piece needs only those with its anchor.
    """
    def search(pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces.piece.map(len).to_numpy()
        sizes = lengths - LENGTH + 1
        ends = np.cumsum(sizes)
        positions = np.arange(ends[-1]) + np.repeat(np.cumsum(lengths) - lengths - ends + sizes, sizes)
        group = _equal_strings(b"".join(pieces.piece), positions)
        first = np.full(group.max() + 1, LAST)
        np.minimum.at(first, group, np.repeat(pieces["first"].to_numpy(), sizes))
        holders = first[group]
        shared = np.logical_or.reduceat(holders < np.repeat(pieces["last"].to_numpy(), sizes), ends - sizes)
        found = [holders[end - size:end] for end, size in zip(ends[shared], sizes[shared])]
        # Without a type, an empty column would become one of numbers.
        return pd.DataFrame({"anchor": pieces.anchor[shared].to_numpy(), "digest": pieces.digest[shared].to_numpy(),
                             "holders": pd.Series(found, dtype=object)})

    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        open_anchor = frame.anchor == frame.anchor.iloc[-1]
        held = frame[open_anchor]
        if not open_anchor.all():
            yield search(frame[~open_anchor])
    if held is not None and len(held):
        yield search(held)


@F.pandas_udf(_REMAINDER)
def _remove(texts: pd.Series, starts: pd.Series, bits: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, held in zip(texts, starts, bits):
        data = text.encode()
        if start is None:
            rows.append((data, 0, 0))
            continue
        piece, string = np.nonzero(held[:, None] >> np.arange(MOST) & 1)
        begun = np.zeros(len(data) + LENGTH, np.int64)
        begun[start[piece] + string + LENGTH] = 1
        begun = np.cumsum(begun)
        covered = begun[LENGTH:] > begun[:-LENGTH]
        spans = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[0])
        rows.append((np.frombuffer(data, np.uint8)[~covered].tobytes(), int(covered.sum()), spans))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row's text as bytes without the passages that documents with smaller ids hold.

    ``docs`` needs ``doc_id`` and ``text``. A byte goes if a string of 50 bytes
    over it also starts in a document with a smaller ``doc_id``; texts are
    judged as given, not as left by other removals. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``.

    Null texts are empty, and texts under 50 bytes stay whole. Rows that share
    an id do not remove each other's passages; rows without one come last.
    """
    docs = docs.select("doc_id", text_or_empty("text").alias("text")).withColumn("version", F.xxhash64("text"))
    doc = F.coalesce("doc_id", F.lit(LAST))
    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    by_anchor = Window.partitionBy("anchor")
    places = stored(
        docs.mapInPandas(_runs, "doc_id long, version long, anchor long, place long")
        .withColumn("first", F.min(doc).over(by_anchor)).withColumn("last", F.max(doc).over(by_anchor))
        .where("first < last")
        .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.collect_list(F.struct("anchor", "place")).alias("places")), "shared_anchors")
    data = F.col("text").cast("binary")
    pieces = stored(docs.join(places, same_text).select("doc_id", "version", F.inline(F.transform(
        "places", lambda found: F.struct(
            found.anchor.alias("anchor"), F.shiftright(found.place, 6).cast("int").alias("start"),
            F.substring(data, (F.shiftright(found.place, 6) + 1).cast("int"),
                        (found.place % 64 + LENGTH - 1).cast("int")).alias("piece"))))), "shared_pieces")
    distinct = stored(pieces.groupBy("anchor", "piece").agg(F.min(doc).alias("first"), F.max(doc).alias("last"))
                      .withColumn("digest", F.xxhash64("piece")), "distinct_pieces")
    holders = stored(distinct.repartition("anchor").sortWithinPartitions("anchor")
                     .mapInPandas(_first_holders, "anchor long, digest long, holders array<long>"), "first_holders")
    found = stored(
        pieces.select("anchor", F.xxhash64("piece").alias("digest"), "doc_id", "version", "start")
        .join(holders, ["anchor", "digest"]).withColumn("bits", F.expr(_HELD_BEFORE)).where("bits != 0")
        .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.collect_list(F.struct("start", "bits")).alias("found")), "repeated_passages")
    return (docs.join(found, same_text, "left")
            .withColumn("result", _remove("text", "found.start", "found.bits"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "result.n_removed",
                    "result.n_spans", "result.kept"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it earlier documents hold, and a digest of what stays."""
    return drop_repeated_passages(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Similarity join of texts by the Jaccard similarity of their word n-grams.

MinHash bands propose groups of texts that may be similar. Every pair inside a
group is then compared on its full n-gram sets, block by block, so that a large
group is spread over many tasks and its pairs are counted but never listed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.components import components
from tickforge.llm.tables import read, stored, text_or_empty, with_keys

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 100
# Texts of a group compared with each other in one task are at most twice this many.
BLOCK = 256
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL,
                   max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The most rows a band can have so that few enough bands reach the recall at this similarity."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, max_hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    return best


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, ignoring case.

    A text of fewer words is one n-gram; one without words has none. All hashes
    come from running sums of one polynomial over the bytes.
    """
    joined = " ".join(text.lower().split()).encode()
    if not joined:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(joined, np.uint8)
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(_BYTE_VALUES[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)])
    gaps = np.flatnonzero(raw == 32)
    starts, stops = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(raw)]])
    count = max(1, len(starts) - words + 1)
    starts, stops = starts[:count], stops[-count:]
    found = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(raw))[starts]
    found ^= found >> np.uint64(32)
    return np.unique(found * _BASE)


def _sketches(bands: int, rows: int, words: int):
    """Per text, a digest of its n-gram set and one hash per band."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    mixers = draw.integers(1, 1 << 63, rows, dtype=np.uint64) | np.uint64(1)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            digests, signatures = [], []
            for text in frame.text:
                grams = ngrams(text, words)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                lowest = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
                for start in range(0, len(short), 4096):
                    lowest = np.minimum(lowest, (short[start:start + 4096, None] * factors + offsets).min(axis=0))
                hashes = (lowest.reshape(bands, rows).astype(np.uint64) * mixers).sum(axis=1, dtype=np.uint64)
                signatures.append((hashes * _BASE).view(np.int64))
            yield pd.DataFrame({"doc_id": frame.doc_id, "digest": digests, "bands": signatures})

    return sketch


def _verify(similarity: float, words: int):
    """Links inside one pair of blocks: per text its number of links, and edges that connect what is linked."""
    def overlaps(sets: list[np.ndarray]) -> np.ndarray:
        """Shared n-grams of every two sets, from the n-grams that occur in two or more."""
        owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        grams, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = counts > 1
        column = np.cumsum(common) - 1
        keep = common[place]
        owner, column = owner[keep], column[place[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(common.sum()), 4096):
            start, stop = np.searchsorted(column, [first, first + 4096])
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[start:stop], column[start:stop] - first] = 1
            shared += has @ has.T
        return shared

    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("digest", ignore_index=True)
        sets = [ngrams(text, words) for text in frame.text]
        sizes = np.array(list(map(len, sets)), float)
        shared = overlaps(sets).astype(float)
        linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
        np.fill_diagonal(linked, False)
        # Two blocks: pairs inside one of them are compared where it stands alone.
        if frame.low.iloc[0] != frame.high.iloc[0]:
            linked &= frame.block.to_numpy()[:, None] != frame.block.to_numpy()
        links = linked @ frame.copies.to_numpy()
        root = np.full(len(sets), -1)
        for seed in range(len(sets)):
            reached = np.array([seed]) if root[seed] < 0 else np.zeros(0, int)
            while len(reached):
                root[reached] = seed
                reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
        return pd.DataFrame({"digest": frame.digest, "root": frame.digest.iloc[root].to_numpy(),
                             "links": links})[links > 0]

    return verify


def similar_texts(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                  recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: its group of near-duplicates and its number of links.

    ``docs`` needs ``doc_id`` and ``text``. Two texts are linked when the
    Jaccard similarity of their sets of word n-grams is at least ``similarity``.
    ``n_links`` counts linked rows, ``group_id`` is the smallest ``doc_id``
    reachable over links, and ``digest`` names the n-gram set. A pair at just
    ``similarity`` is found with probability ``recall``; no pair below is linked.

    Texts without words, null ones too, link with nothing. Equal sets are
    compared once and counted as often as they occur. Rows without ``doc_id``
    are linked like others but never name a group unless no other row can.
    """
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    bands, rows = bands_and_rows(similarity, recall)
    sketches = stored(docs.mapInPandas(_sketches(bands, rows, words),
                                       "doc_id long, digest binary, bands array<long>"), "text_sketches")
    sets = (sketches.where("digest IS NOT NULL").groupBy("digest")
            .agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("copies"))
            .select("digest", "copies", "first.*"))
    sets = stored(sets, "text_sets")

    # Sets that share a band are candidates: link each to the smallest of its bucket.
    spread = sets.select("digest", F.posexplode("bands").alias("band", "hash"))
    buckets = (spread.groupBy("band", "hash").agg(F.min("digest").alias("b"), F.max("digest").alias("top"))
               .where("b <> top").drop("top"))
    candidates = components(spread.join(buckets, ["band", "hash"]).select(F.col("digest").alias("a"), "b"))
    groups = candidates.unionByName(candidates.select(F.col("b").alias("a"), "b").distinct())
    sizes = groups.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (groups.join(sizes, "b").select(F.col("a").alias("digest"), F.col("b").alias("candidates"), "blocks",
                                             F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int").alias("block"))
              .join(sets.select("digest", "copies", F.col("doc_id").alias("_id")), "digest"))
    # Ids may repeat, so the n-gram set decides which row's text was meant.
    texts = (docs.join(placed, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id", "doc_id")
             .mapInPandas(_only_own_text(words), "text string, digest binary, candidates binary, blocks int, "
                                                 "block int, copies long").dropDuplicates(["digest"]))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    verified = stored(
        texts.withColumn("other", other).withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other")).groupBy("candidates", "low", "high")
        .applyInPandas(_verify(similarity, words), "digest binary, root binary, links long"), "verified_links")

    links = verified.groupBy(F.col("digest").alias("_digest")).agg(F.sum("links").alias("links"))
    joined = components(verified.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    named = (sets.select(F.col("digest").alias("_digest"), "doc_id", "copies").join(links, "_digest", "left")
             .join(joined.select(F.col("a").alias("_digest"), "b"), "_digest", "left")
             .withColumn("component", F.coalesce("b", "_digest")))
    names = named.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    named = named.join(names, "component").select(
        "_digest", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (sketches.drop("bands").join(named, F.col("digest") == F.col("_digest"), "left")
            .select("doc_id", F.when(F.col("_digest").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
                    .alias("group_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "digest"))


def _only_own_text(words: int):
    def own(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            digests = [hashlib.blake2b(ngrams(text, words).tobytes(), digest_size=16).digest() for text in frame.text]
            yield frame[[a == b for a, b in zip(digests, frame.digest)]]

    return own


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest ``doc_id``; all columns stay.

    Texts without words all stay. Of rows that share the smallest id of a
    group, those with the same text count as one.
    """
    kept = similar_texts(docs).where(F.col("doc_id").eqNullSafe(F.col("group_id")))
    kept = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    rows = with_keys(docs, doc_id=F.col("doc_id"), version=F.xxhash64("text"))
    return (rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .dropDuplicates(["doc_id", "version"]).select("row.*"))


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and links."""
    return similar_texts(read(spark, tables_dir, "documents")).drop("digest")

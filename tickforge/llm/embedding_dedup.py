"""Near-duplicate embeddings by sorted projection passes.

In each pass, vectors are sorted by the signs of random projections, so that close
vectors tend to stand together. Those that share all signs of a pass form a run,
and all vectors of a run are compared. Where vectors lie dense, runs are long and
are spread over many tasks: that takes time but loses no pair. The close pairs of
all passes join vectors to groups. All pairs inside a group are then compared,
block by block, so that a large group is spread over many tasks and its pairs are
counted but never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.components import components
from tickforge.llm.tables import read, stored

SIMILARITY = 0.9
RECALL = 0.97
# Vectors compared at once with others.
BLOCK = 512
# Longer runs are dealt to several tasks, and so are larger groups.
ROWS_PER_TASK = 16 * BLOCK
# Up to this many blocks, a group's blocks hold BLOCK vectors; those of larger groups hold more.
SMALL_BLOCKS = 64


def signs_needed(count: int) -> int:
    """Signs that split ``count`` vectors into runs of about a block, if they lie in all directions."""
    return max(1, math.ceil(math.log2(max(count, 1) / BLOCK)))


def passes_needed(signs: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Passes that find a pair of just this similarity with the wanted probability.

    A pair is found in each pass in which it agrees on all ``signs``: no random
    plane passes between the two. How dense other vectors lie does not matter.
    """
    found = (1 - math.acos(similarity) / math.pi) ** signs
    return 1 if found >= recall else math.ceil(math.log(1 - recall) / math.log1p(-found))


def _signs(passes: int, signs: int):
    """Each vector with its run in every pass: the signs of that pass's projections as one number."""
    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = np.int64(1) << np.arange(signs, dtype=np.int64)
        for frame in frames:
            for size, same in frame.groupby(frame.embedding.map(len)):
                vectors = np.stack(same.embedding.to_numpy()).astype(float)
                found = [(vectors @ np.random.default_rng([number, size]).standard_normal((size, signs)) > 0) @ places
                         for number in range(passes)]
                yield same.assign(dimensions=size, runs=list(np.stack(found, axis=1)))

    return runs


def _unit(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings.to_numpy()).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _connect(similarity: float):
    """Links within a run, or two blocks of it, as few as connect what is close."""
    def connect(frame: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = frame.vec_id.to_numpy(), _unit(frame.embedding)
        # Each vector's group so far is named by the place of one of its vectors.
        groups, edges = np.arange(len(frame)), []
        for start in range(0, len(frame), BLOCK):
            close = vectors[start:start + BLOCK] @ vectors[:start + BLOCK].T >= similarity
            close &= np.tri(*close.shape, start - 1, dtype=bool)
            for row in np.flatnonzero(close.any(axis=1)):
                own, others = groups[start + row], groups[:start + BLOCK][close[row]]
                for group in np.unique(others[others != own]):
                    edges.append((ids[own], ids[group]))
                    groups[groups == group] = own
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return connect


def _block_pairs(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to as many blocks as their ``blocks`` says, once for each pair (``low``, ``high``) with their block."""
    return (rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def close_pairs(classes: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links ``a``, ``b`` that connect the groups of close vectors in ``classes`` (``vec_id``, ``embedding``)."""
    signs = signs_needed(classes.count())
    keyed = stored(classes.select("vec_id", "embedding").mapInPandas(
        _signs(passes_needed(signs, similarity, recall), signs),
        "vec_id long, embedding array<float>, dimensions int, runs array<long>"), "vector_signs")
    run = ["part", "dimensions", "run"]
    rows = keyed.select("vec_id", "embedding", "dimensions", F.posexplode("runs").alias("part", "run"))
    # Stored first, so that Spark knows that there are few long runs or none, and leaves the vectors where they are.
    long_runs = stored(rows.groupBy(*run).agg(F.ceil(F.count("*") / ROWS_PER_TASK).cast("int").alias("blocks"))
                       .where("blocks > 1"), "long_runs")
    placed = rows.join(long_runs, run, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return _block_pairs(placed).groupBy(*run, "low", "high").applyInPandas(_connect(similarity), "a long, b long")


def _count_links(similarity: float):
    """Links of each vector inside one pair of blocks."""
    def count(frame: pd.DataFrame) -> pd.DataFrame:
        vectors, copies = _unit(frame.embedding), frame.copies.to_numpy()
        ids, groups, blocks = frame.vec_id.to_numpy(), frame.component.to_numpy(), frame.block.to_numpy()
        # Two blocks: pairs inside one of them are compared where it stands alone.
        across = frame.low.iloc[0] != frame.high.iloc[0]
        links = np.zeros(len(frame), np.int64)
        for start in range(0, len(frame), BLOCK):
            rows = slice(start, start + BLOCK)
            close = vectors[rows] @ vectors.T >= similarity
            close &= (groups[rows, None] == groups) & (ids[rows, None] != ids)
            if across:
                close &= blocks[rows, None] != blocks
            links[rows] = close @ copies
        return pd.DataFrame({"vec_id": frame.vec_id, "version": frame.version, "links": links})[links > 0]

    return count


def link_counts(members: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """How many rows each vector of ``members`` is close to within its ``component``.

    ``members`` has ``vec_id``, ``version`` (of the embedding), ``embedding``,
    ``copies`` and ``component``. Small groups share tasks.
    """
    size = F.count("*")
    sizes = members.groupBy(F.col("component").alias("_component")).agg(F.greatest(
        F.least(F.ceil(size / BLOCK), F.lit(SMALL_BLOCKS)), F.ceil(size / ROWS_PER_TASK)).cast("int").alias("blocks"))
    shared = F.pmod(F.xxhash64("component"), F.lit(math.ceil(members.count() / BLOCK) or 1))
    placed = (members.join(sizes, F.col("component") == F.col("_component")).drop("_component")
              .withColumn("dimensions", F.size("embedding"))
              .withColumn("alone", F.col("blocks") > 1)
              .withColumn("place", F.when(F.col("alone"), F.col("component")).otherwise(shared)))
    return (_block_pairs(placed).groupBy("alone", "place", "dimensions", "low", "high")
            .applyInPandas(_count_links(similarity), "vec_id long, version long, links long")
            .groupBy("vec_id", "version").agg(F.sum("links").alias("links")))


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``vectors`` with its links and its component.

    ``vectors`` needs ``vec_id`` and ``embedding``. ``n_links`` counts the other
    vectors with a cosine of at least ``similarity``, ``component_id`` is the
    smallest ``vec_id`` that links lead to, and ``kept`` marks that row. No pair
    below ``similarity`` is linked; of those above, at least ``recall`` are
    expected to be found.

    Vectors that are null, empty, zero, or hold a null or non-finite component
    link with nothing, nor do rows without ``vec_id``. Equal vectors are
    compared once and counted as often as they occur; rows sharing a ``vec_id``
    are one node. Vectors of different lengths are not compared.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    good = vectors.where(F.coalesce(usable, F.lit(False)))
    classes = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                     .select("vec_id", "embedding", "copies"), "vector_classes")
    groups = components(close_pairs(classes, similarity, recall)).select(F.col("a").alias("node"), F.col("b").alias("component"))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    classes = classes.withColumn("version", F.xxhash64("embedding"))
    members = stored(classes.join(groups, F.col("vec_id") == F.col("node")).drop("node"), "vector_groups")
    links = link_counts(members, similarity).select(F.col("vec_id").alias("_id"), F.col("version").alias("_version"), "links")
    nodes = (classes.join(members.select(F.col("vec_id").alias("node"), "component").distinct(),
                          F.col("vec_id") == F.col("node"), "left")
             .join(links, (F.col("vec_id") == F.col("_id")) & (F.col("version") == F.col("_version")), "left")
             .select(F.col("embedding").alias("_embedding"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (vectors.join(nodes, F.col("embedding") == F.col("_embedding"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its near-duplicate links and component."""
    return near_duplicates(read(spark, tables_dir, "embeddings"))

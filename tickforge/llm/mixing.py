"""Mixing sources to target weights with nested hash thresholds.

Each document gets a fixed 30-bit hash. Words are summed by source and hash
bucket, the bucket in which a source reaches its budget is found, and only that
bucket is split again. The result is one threshold per source: documents below
it are taken, so nothing is sorted and reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.tables import SPACE_CLASS, read, stored, with_keys

# Three levels of 1,024 buckets each.
LEVEL_BITS = 10
LEVELS = 3
HASH_RANGE = 1 << (LEVEL_BITS * LEVELS)

# Weights given in turn to the sources in code point order.
TURN_WEIGHTS = (5, 2, 1)
# A source is repeated up to this many times its size.
MAX_REPEATS = 3


def word_count(text: str) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    words = F.regexp_count(F.col(text), F.lit(SPACE_CLASS.replace("[", "[^") + "+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def weights_in_turn(sources: DataFrame) -> DataFrame:
    """``sources`` (one row per source) with ``weight``: 5, 2, 1 in turn, null source last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(TURN_WEIGHTS)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, TURN_WEIGHTS)), turn + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``.

    Targets share the total size by weight. None exceeds ``max_repeats`` times
    its source's size; what is over goes to the others by weight. A source is
    at its limit if all sources, filled up to that source's own level (limit
    by weight), fit in the total; the others share what is left.
    """
    everything = Window.partitionBy()
    so_far = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ranked = (sources.withColumn("limit", limit).withColumn("level", F.col("limit") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("all_weight", F.sum("weight").over(everything))
              .withColumn("full", F.sum("limit").over(so_far)
                          + F.col("level") * (F.col("all_weight") - F.sum("weight").over(so_far))
                          <= F.col("total")))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        left * F.col("weight") / F.when(open_weight > 0, open_weight)).alias("target"))


def _bucket(level: int) -> Column:
    """The leading bits of a document's hash at one level."""
    return F.shiftright("hash", LEVEL_BITS * (LEVELS - level))


def _reached(histogram: DataFrame) -> DataFrame:
    """Per source, the bucket in which the running sum reaches ``budget``, and the budget left for it."""
    order = Window.partitionBy("source").orderBy("bucket")
    return (histogram.withColumn("reached", F.sum("words").over(order))
            .where("reached >= budget AND reached - words < budget")
            .select("source", F.col("bucket").alias("edge"),
                    (F.col("budget") - F.col("reached") + F.col("words")).alias("budget"), "words"))


def take_by_targets(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` (``doc_id``, ``source``, ``size``, ``hash``) with ``copies``: how often the mix takes each.

    ``targets`` has ``source``, ``source_size`` and ``target``. Whole passes
    over a source come first; a threshold on the hash picks the rest. Documents
    meet their source's plan on (source, first bucket), so a source with most
    of the rows is spread over many tasks.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("passes", passes)
            .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")))
    first = sized.groupBy("source", _bucket(1).alias("bucket")).agg(F.sum("size").alias("words"))
    first = stored(_null_safe(first, plan, "source", how="left"), "mixing_histogram")
    edges = _reached(first)
    for level in range(2, LEVELS + 1):
        inside = _null_safe(sized.withColumn("edge", _bucket(level - 1)), edges.drop("words"), "source", "edge")
        edges = _reached(inside.groupBy("source", _bucket(level).alias("bucket"), "budget")
                         .agg(F.sum("size").alias("words")))
    # The last bucket holds about one document: take it if that comes nearer to the budget.
    cuts = edges.select("source", (F.col("edge") + F.when(2 * F.col("budget") >= F.col("words"), 1)
                                   .otherwise(0)).alias("cut"))
    buckets = _null_safe(first, cuts, "source", how="left").select(
        "source", "bucket", "source_size", "target", "passes", F.coalesce("cut", F.lit(0)).alias("cut"))
    copies = F.col("passes") + F.when(F.col("hash") < F.col("cut"), 1).otherwise(0)
    return (_null_safe(sized.withColumn("bucket", _bucket(1)), buckets, "source", "bucket")
            .withColumn("copies", copies.cast("int")).drop("bucket", "cut", "passes"))


def _null_safe(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on ``keys``, null matching null; the keys come from the left."""
    right = right.select(*[F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns])
    matches = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, matches, how).drop(*[f"_{k}" for k in keys])


def mix(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many copies of each row of ``docs`` a mix of its sources takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per row
    with ``doc_id``, ``source``, ``size`` (words), ``hash``, ``source_size``,
    ``target`` and ``copies`` (0 to ``max_repeats``).

    A null source is a source of its own, last in order. Null and empty texts
    have size 0. Rows that share id and text are taken alike. A source without
    words has target 0. An empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"),
                               document_hash().alias("hash")), "document_sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return take_by_targets(sized, source_targets(weights_in_turn(sources), max_repeats))


def document_hash() -> Column:
    """A fixed hash of id and text in the range of the thresholds."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(HASH_RANGE))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: left out, once, or repeated. All columns stay."""
    copies = mix(docs).groupBy("doc_id", "hash").agg(F.max("copies").alias("_copies"))
    copies = copies.select(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash"), "_copies").where("_copies > 0")
    rows = with_keys(docs, doc_id=F.col("doc_id"), hash=document_hash())
    return (rows.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")))
            .select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    return mix(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

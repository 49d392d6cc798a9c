"""Language identification by Bayesian fusion of text and address evidence.

A trigram model gives each text a likelihood per language. Grouped sums of what
the texts say then tell how languages go with declared languages and address
suffixes, and how common each language is on a host. Host priors are smoothed
towards the host's domain, and those towards the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import read, stored, text_or_empty, with_keys

# The trigram model is fitted on about this many different texts of each label at most.
TRAINING_ROWS = 3000
# A label needs this many texts in the whole table to count as a language.
LEAST_TEXTS = 5
TRIGRAM_BITS = 16
CHUNK = 1 << 20
# Texts that a domain's or table's shares weigh in a host's or domain's prior.
SMOOTHING = 10.0
UNKNOWN = "und"
MIN_CONFIDENCE = 0.5
_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's letter trigrams, in pieces of bounded size."""
    for start in range(0, len(text), CHUNK):
        # Two characters of overlap, so that no trigram is lost between pieces.
        piece = f" {text[max(0, start - 2):start + CHUNK]} " if start == 0 else text[start - 2:start + CHUNK]
        codes = np.frombuffer(piece.lower().encode("utf-32-le"), "<u4").astype(np.uint32)
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)) + codes[2:]
        yield (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - TRIGRAM_BITS)


def training_texts(labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Different texts of every label with ``LEAST_TEXTS`` texts or more: all, or about ``rows`` of them.

    Each label has its own bound on the texts' hash, so a rare one loses nothing
    to common ones, and reruns agree.
    """
    labelled = labelled.where("label IS NOT NULL AND text IS NOT NULL").select("label", "text")
    place = F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5
    bounds = (labelled.groupBy("label", place.alias("place")).agg(F.count("*").alias("texts"))
              .groupBy("label").agg(F.sum("texts").alias("texts"), (rows / F.count("*")).alias("bound"))
              .where(F.col("texts") >= LEAST_TEXTS).select(F.col("label").alias("_label"), "bound"))
    # One row per language.
    return (labelled.join(F.broadcast(bounds), (F.col("label") == F.col("_label")) & (place <= F.col("bound")))
            .select("label", "text").distinct())


def fit_trigrams(labelled: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Log-probabilities of trigram buckets by language.

    ``labelled`` has ``text`` and ``label``; ``rows`` bounds the texts taken of
    each label. Only one row of counts per language reaches the driver.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for label, text in zip(frame.label, frame.text):
                counts = totals.setdefault(label, np.zeros(1 << TRIGRAM_BITS))
                for piece in _trigrams(text):
                    counts += np.bincount(piece, minlength=len(counts))
        for label, counts in totals.items():
            yield pd.DataFrame({"label": [label], "counts": [counts]})

    found = (training_texts(labelled, rows).repartition("label")
             .mapInPandas(count, "label string, counts array<double>").collect())
    counts = {row.label: np.array(row.counts) for row in found}
    return {label: np.log((counts[label] + 0.05) / (counts[label].sum() + 0.05 * len(counts[label])))
            for label in sorted(counts)}


def _likelihoods(model: np.ndarray):
    """Log-likelihood of the text (markup removed) per language; null for a text without letters."""
    @F.pandas_udf("array<double>")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, markup in batches:
            scores = []
            for text, marked_up in zip(texts, markup):
                text = _MARKUP.sub(" ", text) if marked_up else text
                has_letter = any(map(str.isalpha, text))
                scores.append(sum(model[:, piece].sum(axis=1) for piece in _trigrams(text)) if has_letter else None)
            yield pd.Series(scores, dtype=object)

    return score


def _soft_counts(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Per key, how many texts go to each language, by the texts' own likelihood."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("share")[i]) for i in range(size)]).alias("counts"))


def _smoothed(counts: Column, towards: Column) -> Column:
    """Shares of ``counts`` after adding ``SMOOTHING`` texts spread like ``towards``."""
    total = F.aggregate(counts, F.lit(SMOOTHING), lambda a, x: a + x)
    return F.zip_with(counts, towards, lambda n, p: (n + p * SMOOTHING) / total)


def _softmax(scores: Column) -> Column:
    exps = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(exps, lambda x: x / F.aggregate(exps, F.lit(0.0), lambda a, y: a + y))


def identify(rows: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``rows`` without ``text``, with ``language``, ``confidence`` and ``accepted``.

    ``rows`` needs ``text``, ``is_markup``, ``declared`` (language), ``host``,
    ``domain`` and ``suffix``; each but the text may be null and then counts as
    a value of its own. ``language`` is ``und`` for texts that are more likely
    random than any known language, and for texts without letters, null ones
    too. ``accepted`` is false for those and where the confidence is under
    ``MIN_CONFIDENCE``. An empty model calls every text ``und``.
    """
    languages = [*model, UNKNOWN]
    size = len(languages)
    # To the unknown language all trigrams are alike.
    table = np.stack([*model.values(), np.full(1 << TRIGRAM_BITS, -TRIGRAM_BITS * np.log(2))])
    clues = ["declared", "suffix", "domain", "host"]
    scored = rows.withColumn("scores", _likelihoods(table)(text_or_empty("text"), F.col("is_markup"))).drop("text")
    scored = stored(scored.withColumn("clues", F.xxhash64(F.to_json(F.struct(*clues)))), "language_likelihoods")

    # From here on, texts with the same clues are one row.
    groups = _soft_counts(scored.where("scores IS NOT NULL").withColumn("share", _softmax(F.col("scores"))),
                          ["clues", *clues], size)
    groups = stored(groups, "language_clues").withColumn(
        "share", F.col("counts")).drop("counts")
    overall = F.array(*[F.lit(1.0 / size)] * size)
    whole = _soft_counts(groups, [], size).select(_smoothed(F.coalesce("counts", overall), overall).alias("p")).first()
    overall = F.array(*[F.lit(p if p is not None else 1.0 / size) for p in (whole.p or [None] * size)])
    for clue in ("declared", "suffix"):
        # How much more common a language is with this clue than overall: the clue's likelihood ratio.
        seen = _soft_counts(groups, [clue], size).select(
            F.col(clue).alias("_key"), F.zip_with(_smoothed(F.col("counts"), overall), overall,
                                                  lambda p, q: F.log(p / q)).alias(f"{clue}_evidence"))
        groups = groups.join(seen, F.col(clue).eqNullSafe(F.col("_key")), "left").drop("_key")
    domains = _soft_counts(groups, ["domain"], size).select(
        F.col("domain").alias("_domain"), _smoothed(F.col("counts"), overall).alias("domain_prior"))
    hosts = _soft_counts(groups, ["domain", "host"], size).join(
        domains, F.col("domain").eqNullSafe(F.col("_domain"))).select(
        "_domain", F.col("host").alias("_host"), _smoothed(F.col("counts"), F.col("domain_prior")).alias("prior"))
    groups = groups.join(hosts, F.col("domain").eqNullSafe(F.col("_domain")) & F.col("host").eqNullSafe(F.col("_host")))
    evidence = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y),
                      [F.transform("prior", lambda p: F.log(p)), F.col("declared_evidence"), F.col("suffix_evidence")])
    groups = groups.select(F.col("clues").alias("_clues"), evidence.alias("evidence"))

    fused = (scored.join(groups, F.col("clues") == F.col("_clues"), "left")
             .withColumn("chances", _softmax(F.zip_with("scores", "evidence", lambda x, y: x + y)))
             .withColumn("confidence", F.array_max("chances")))
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("chances", F.col("confidence")).cast("int"))
    return (fused.withColumn("language", F.coalesce(best, F.lit(UNKNOWN)))
            .withColumn("accepted", F.coalesce((F.col("language") != UNKNOWN)
                                               & (F.col("confidence") >= MIN_CONFIDENCE), F.lit(False)))
            .drop("scores", "clues", "_clues", "evidence", "chances"))


def document_clues(docs: DataFrame) -> DataFrame:
    """Documents for ``identify``: the source stands for the host."""
    return docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.lit(False).alias("is_markup"),
                       F.col("lang").alias("declared"), F.col("source").alias("host"),
                       F.lit(None).cast("string").alias("domain"), F.lit(None).cast("string").alias("suffix"))


def page_clues(pages: DataFrame) -> DataFrame:
    """Web pages for ``identify``: the language declared in the markup, and the parts of the address."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    return pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id", F.col("html").alias("text"),
                        F.lit(True).alias("is_markup"), F.nullif(declared, F.lit("")).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"))


def labelled_texts(docs: DataFrame) -> DataFrame:
    """Documents as labelled examples for ``fit_trigrams``."""
    return docs.select("text", F.col("lang").alias("label"))


def crawl_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and of every web page; ``doc_id`` or ``page_id`` tells which it is."""
    docs = read(spark, tables_dir, "documents")
    rows = document_clues(docs).unionByName(page_clues(read(spark, tables_dir, "pages")))
    return identify(rows, fit_trigrams(labelled_texts(docs))).select(
        "doc_id", "page_id", "language", "confidence", "accepted", "declared", "host")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` whose language is known with confidence; all columns stay, and repeated rows too."""
    found = identify(document_clues(docs).withColumn("version", F.xxhash64("text")),
                     fit_trigrams(labelled_texts(docs)))
    rejected = found.where("NOT accepted").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    rows = with_keys(docs, doc_id=F.col("doc_id"), version=F.xxhash64("text"))
    return rows.join(rejected, F.col("doc_id").eqNullSafe(F.col("_id"))
                     & (F.col("version") == F.col("_version")), "left_anti").select("row.*")

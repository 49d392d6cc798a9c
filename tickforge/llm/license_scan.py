"""License notices in texts: a trained paragraph classifier, confirmed against license templates.

A sparse logistic regression over words and word pairs tells which license
family a paragraph speaks of, or that it is ordinary text. A second regression
on held-out paragraphs turns its margin into a probability. A named family must
also share most of its terms with one of the family's templates, and a word that no
other family has. Each family that passes is reported, so a choice of licenses
gives several; a notice that passes for none is ``unknown``. SPDX identifiers
name their license themselves. Spark ML fits both models on a bounded
sample; all texts are scored by joins and grouped sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.tables import read, stored, text_or_empty

UNKNOWN = "unknown"
NONE = "none"

# Wording of common license notices and of the opening grants of the licenses, by family.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0",
               "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction",
            "SPDX-License-Identifier: MIT"],
    "BSD": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0"],
    "CC": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public domain": ["This is free and unencumbered software released into the public domain.",
                      "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "all rights reserved": ["All rights reserved.", "Copyright 2020 by the authors. All rights reserved."],
    UNKNOWN: ["Licensed under the license of its owner.", "This work is released under its own license, version 1.",
              "Use of this software is governed by the license agreement that comes with it.",
              "See the LICENSE file for the terms of this license."],
}

# First letters of SPDX identifiers by family; GPL stands for all GNU licenses. Others are unknown.
SPDX_FAMILIES = {"Apache-": "Apache", "MIT": "MIT", "BSD-": "BSD", "GPL-": "GPL", "LGPL-": "GPL", "AGPL-": "GPL", "MPL-": "MPL",
                 "CC-": "CC", "CC0-": "public domain", "Unlicense": "public domain"}
SPDX_LINE = r"(?i)SPDX-License-Identifier:((?:[\s(]*[\w.+-]+[\s)]*\b(?:AND|OR|WITH)\b)*[\s(]*[\w.+-]+)"

# The classifier is fitted on at most this many paragraphs of the corpus, besides the templates.
TRAINING_ROWS = 4000
# Words in each of the overlapping parts that long templates are also learned by, as wrapped lines show them.
PART = 10
NOTICE_WEIGHT = 20.0
MIN_PROBABILITY = 0.5
# Least share of the shorter one's terms that a notice and a template have in common.
MIN_OVERLAP = 0.6


BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), BETWEEN_WORDS), lambda word: word != "")


def _terms(words: str) -> Column:
    """The different words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda pair: pair.isNotNull())))


def _paragraphs(docs: DataFrame) -> DataFrame:
    """One row per line that holds a letter or digit; ``row`` tells repeated rows apart."""
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("version"),
                        F.split(text_or_empty("text"), "\n").alias("lines"))
            .select("row", "doc_id", "version", F.posexplode("lines").alias("line", "paragraph"))
            .where(F.col("paragraph").rlike(r"[\p{L}\p{N}]")))


def template_terms(spark: SparkSession) -> DataFrame:
    """``family``, ``words`` and ``terms`` of every template."""
    rows = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(text).alias("text"))
                     for family, texts in TEMPLATES.items() for text in texts])
    return (spark.range(1).select(F.inline(rows)).select("family", _words("text").alias("words"))
            .withColumn("terms", _terms("words")))


def _likest(templates: list[Row], terms: str, size: Callable[[Column], Column]) -> Column:
    """``overlap`` and ``family`` of the template that shares most terms, as a part of ``size``."""
    return F.array_max(F.array(*[
        F.struct((F.size(F.array_intersect(terms, F.array(*map(F.lit, row.terms)))) / size(F.lit(len(row.terms)))).alias("overlap"),
                 F.lit(row.family).alias("family")) for row in templates]))


def _identified(expression: str) -> Column:
    """The families that an SPDX ``expression`` names; none for an empty one."""
    names = F.filter(F.regexp_extract_all(expression, F.lit(r"[\w.+-]+"), F.lit(0)),
                     lambda name: ~F.upper(name).isin("AND", "OR", "WITH") & ~F.lower(name).contains("exception"))
    return F.transform(names, lambda name: F.coalesce(
        *[F.when(F.startswith(F.lower(name), F.lit(start.lower())), family) for start, family in SPDX_FAMILIES.items()], F.lit(UNKNOWN)))


def _confirmed(templates: list[Row], family: str) -> Column:
    """Whether ``known`` terms of a text of ``size`` terms match a template of ``family``, one word that only it has included."""
    others = {term for row in templates if row.family != family for term in row.terms}
    telling = [sorted(term for term in set(row.terms) - others if term.isalpha()) for row in templates]
    matches = [(F.size(F.array_intersect("known", F.array(*map(F.lit, row.terms))))
                >= MIN_OVERLAP * F.least(F.col("size"), F.lit(len(row.terms))))
               & F.arrays_overlap("known", F.array(*map(F.lit, words)))
               for row, words in zip(templates, telling) if row.family == family and words]
    return F.array_contains(F.array(*matches), True)


def training_paragraphs(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``family``, ``terms`` and ``held_out`` of the templates, their parts and a sample of ``docs``.

    The sample is the ``rows`` paragraphs with the lowest hash of document and
    place, out of about twice as many documents, so that sorting it takes no more
    on a larger corpus. Paragraphs like a template carry its family, others ``none``; those
    that speak of licenses or copyright in other words are left out.
    """
    templates = template_terms(docs.sparkSession)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - PART + 1, F.lit(1)), F.lit(2))
    parts = (templates.select("family", F.explode(F.transform(starts, lambda at: F.slice("words", at, PART))).alias("words"))
             .select("family", _terms("words").alias("terms")))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, docs.count() // (2 * rows)))) == 0)
    sample = (_paragraphs(drawn).orderBy(F.xxhash64("doc_id", "version", "line"), "row").limit(rows)
              .withColumn("words", _words("paragraph")).select("row", "line", _terms("words").alias("terms")))
    likest = sample.withColumn("best", _likest(templates.collect(), "terms", lambda size: F.greatest(F.size("terms"), size)))
    family = F.when(F.col("best.overlap") >= MIN_OVERLAP, F.col("best.family")).otherwise(NONE)
    labelled = likest.select(family.alias("family"), "terms").where(
        (F.col("family") != NONE) | ~F.arrays_overlap("terms", F.array(*map(F.lit, ("license", "licensed", "licence", "copyright")))))
    return (parts.unionByName(labelled).withColumn("held_out", F.pmod(F.xxhash64("terms"), F.lit(4)) == 0)
            .unionByName(templates.select("family", "terms", F.lit(False).alias("held_out"))))


def fit_families(training: DataFrame) -> tuple[DataFrame, list[float]]:
    """Weights by ``term``, one for each of ``TEMPLATES`` and ``none``, and the families' base scores.

    Only the terms of the templates are features; others say nothing for a license.
    """
    classes = [*TEMPLATES, NONE]
    labelled = training.withColumn("label", (F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1).cast("double"))
    # Notices are rare among paragraphs; they weigh more, so that the families are told apart.
    labelled = labelled.withColumn("weight", F.when(F.col("family") == NONE, 1.0).otherwise(NOTICE_WEIGHT))
    terms = [row.term for row in template_terms(training.sparkSession).select(F.explode("terms").alias("term"))
             .distinct().orderBy("term").collect()]
    vectors = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features").setBinary(True)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=40,
                               standardization=False, weightCol="weight").fit(vectors.transform(labelled))
    weights = model.coefficientMatrix.toArray().T
    frame = training.sparkSession.createDataFrame(list(zip(terms, weights.tolist())), "term string, weights array<double>")
    return stored(frame.coalesce(1), "license_weights"), model.interceptVector.toArray().tolist()


def speaks_for_license(weights: DataFrame) -> str:
    """Pattern of the words that begin a term which speaks more for some license than for ordinary text.

    No text without one of them can score as a notice, so others need no scoring.
    """
    rows = weights.where(F.array_max("weights") > F.element_at("weights", -1)).select("term").collect()
    return rf"\b(?:{'|'.join(sorted({row.term.split(' ')[0] for row in rows}))})\b"


def _scored(paragraphs: DataFrame, keys: list[str], weights: DataFrame, base: list[float]) -> DataFrame:
    """Every paragraph with a known term: the ``known`` terms, and by how much each family and the best one beat ordinary text.

    ``paragraphs`` has ``keys`` and ``terms``. The broadcast weights are bounded
    by the terms of the templates.
    """
    sums = [F.sum(F.col("weights")[i]) for i in range(len(base))]
    scores = [F.coalesce(total, F.lit(0.0)) + start for total, start in zip(sums, base)]
    margins = F.array(*[score - scores[-1] for score in scores[:-1]])
    # The outer form keeps Spark from building all terms twice to skip empty arrays.
    return (paragraphs.select(*keys, F.size("terms").alias("size"), F.explode_outer("terms").alias("term"))
            .join(F.broadcast(weights), "term").groupBy(*keys, "size")
            .agg(margins.alias("margins"), F.collect_list("term").alias("known"))
            .withColumn("margin", F.array_max("margins")))


def fit_probability(held_out: DataFrame, weights: DataFrame, base: list[float]) -> tuple[float, float]:
    """Slope and offset that turn a margin into the log-odds of a license notice."""
    rows = held_out.withColumn("id", F.monotonically_increasing_id())
    margins = _scored(rows.withColumn("is_notice", (F.col("family") != NONE).cast("double")).drop("family"),
                      ["id", "is_notice"], weights, base)
    if margins.select("is_notice").distinct().count() < 2:
        return 1.0, 0.0
    model = LogisticRegression(featuresCol="features", labelCol="is_notice", regParam=0.01).fit(
        margins.select("is_notice", array_to_vector(F.array("margin")).alias("features")))
    return float(model.coefficients[0]), float(model.intercept)


def find_licenses(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per row of ``docs`` with ``notices``: first line (from 0), family and probability, in order of lines.

    Neighbouring lines that speak of one family are one notice.
    ``docs`` needs ``doc_id`` and ``text``. Null and empty texts have no
    notices. Repeated rows each get their own result; an empty table gives an
    empty one.
    """
    training = stored(training_paragraphs(docs, rows).coalesce(1), "license_training")
    weights, base = fit_families(training.where("NOT held_out"))
    slope, offset = fit_probability(training.where("held_out"), weights, base)

    keys = ["row", "doc_id", "version", "line", "expression"]
    candidates = (_paragraphs(docs).withColumn("expression", F.regexp_extract("paragraph", SPDX_LINE, 1))
                  .where(F.lower("paragraph").rlike(speaks_for_license(weights)) | (F.col("expression") != "")))
    scored = _scored(candidates.withColumn("words", _words("paragraph")).select(*keys, _terms("words").alias("terms")),
                     keys, weights, base)
    probability = lambda margin: 1 / (1 + F.exp(-(margin * slope + offset)))
    likely = scored.where((probability(F.col("margin")) >= MIN_PROBABILITY) | (F.col("expression") != ""))
    templates = template_terms(docs.sparkSession).collect()
    found = [F.when((probability(F.col("margins")[i]) >= MIN_PROBABILITY) & _confirmed(templates, family),
                    F.struct(F.lit(family).alias("family"), probability(F.col("margins")[i]).alias("probability")))
             for i, family in enumerate(TEMPLATES) if family != UNKNOWN]
    named = F.concat(F.transform(_identified("expression"), lambda family: F.struct(family.alias("family"), F.lit(1.0).alias("probability"))),
                     F.filter(F.array(*found), lambda notice: notice.isNotNull()))
    other = F.array(F.struct(F.lit(UNKNOWN).alias("family"), probability(F.col("margin")).alias("probability")))
    # Repeated rows hold the same notices.
    notices = (likely.select("doc_id", "version", "line", named.alias("named"), other.alias("other"))
               .select("doc_id", "version", "line", F.inline(F.when(F.size("named") > 0, F.col("named")).otherwise(F.col("other"))))
               .groupBy("doc_id", "version", "line", "family").agg(F.max("probability").alias("probability")))
    # A notice wrapped over several lines is one, and its lines that name no license belong to it.
    text = Window.partitionBy("doc_id", "version")
    beside = F.max(F.col("family") != UNKNOWN).over(text.orderBy("line").rangeBetween(-1, 1))
    goes_on = F.lag("line").over(Window.partitionBy("doc_id", "version", "family").orderBy("line")) == F.col("line") - 1
    notices = (notices.withColumn("beside", beside).withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))
               .where(~F.col("goes_on") & ((F.col("family") != UNKNOWN) | ~F.col("beside")))
               .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
               .agg(F.array_sort(F.collect_list(F.struct("line", "family", "probability"))).alias("notices")))
    none = F.array().cast("array<struct<line:int,family:string,probability:double>>")
    return (docs.select("doc_id", F.xxhash64("text").alias("version"))
            .join(notices, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
            .select("doc_id", F.coalesce("notices", none).alias("notices")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its license families, how many notices it holds, and where each stands."""
    return find_licenses(read(spark, tables_dir, "documents")).select(
        "doc_id", F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("licenses"),
        F.size("notices").cast("long").alias("n_notices"), "notices")

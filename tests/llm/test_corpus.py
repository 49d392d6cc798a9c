"""Corpus operators against brute force on small tables with nulls, ties, repeats and odd columns."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickforge.llm import (bpe, embedding_dedup, exact_dedup, golomb, language_id, license_scan, line_dedup, mixing,
                           ngram_join, passage_dedup, personal_data)
from tickforge.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, digest string, version int, _id int, row int"
LINE = "This Sentence is long enough to be counted as a line."


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, common lines, short, empty and null texts, repeated rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(300)]
    found = [" ".join(draw.choices(words, k=60)) for _ in range(20)]
    found += [found[0], found[1].replace(" ", " \n\t"), found[2] + " end", found[3] + " " + LINE, None, "", " ", "ab"]
    found += [f"{found[i]}\n {LINE.lower()} \nx" for i in range(4, 10)]
    found += [found[11][:200] + found[12][100:], "é" * 60, "é" * 61, found[13] * 40]
    rows = list(enumerate(found)) + [(5, found[5]), (5, found[6]), (None, found[7]), (None, None), (99, found[0])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}" if n % 7 else None, "x", 1, 2, 3)
                                  for n, (i, t) in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_every_operator_takes_an_empty_table(spark, empty):
    assert exact_dedup.duplicate_classes(empty).count() == 0
    assert line_dedup.drop_common_lines(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert ngram_join.similar_texts(empty).count() == 0
    assert passage_dedup.drop_repeated_passages(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert language_id.keep_identified(empty).count() == 0
    assert bpe.encode(empty).count() == 0
    assert license_scan.find_licenses(empty).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_stages_keep_all_columns(docs):
    for stage in (exact_dedup.drop_duplicates, ngram_join.drop_similar, mixing.mixed_documents,
                  language_id.keep_identified):
        assert stage(docs).columns == docs.columns
        assert stage(docs).count() > 0


def test_equal_texts(docs, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert _rows(exact_dedup.duplicate_classes(docs)) == sorted(expected, key=repr)
    assert exact_dedup.drop_duplicates(docs).count() == len(groups)


def test_golomb_codes_round_trip():
    draw = np.random.default_rng(1)
    for values in ([], [0], [7, 8], [0, 2**64 - 1], draw.integers(0, 2**64, 5000, dtype=np.uint64)):
        values = np.unique(np.array(values, np.uint64))
        assert (golomb.decode(golomb.encode(values)) == values).all()


def test_common_lines_stay_in_the_newest_document(docs, texts):
    keys, shown = defaultdict(set), lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(shown(line)) >= 40:
                keys[shown(line)].add(i)
    last = {k: max((i for i in ids if i is not None), default=None) for k, ids in keys.items() if len(ids) >= 5}
    expected = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(shown(line), i) == i]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert last and _rows(line_dedup.drop_common_lines(docs)) == sorted(expected, key=repr)


def test_repeated_passages(docs, texts):
    first = {}
    for i, text in texts:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            key = data[at:at + 50]
            first[key] = min(first.get(key, 1 << 62), 1 << 62 if i is None else i)
    expected = []
    for i, text in texts:
        data = (text or "").encode()
        gone = {at + k for at in range(len(data) - 49) for k in range(50)
                if first[data[at:at + 50]] < (1 << 62 if i is None else i)}
        spans = sum(at - 1 not in gone for at in gone)
        expected.append((i, len(data), len(gone), spans, bytes(b for at, b in enumerate(data) if at not in gone)))
    found = [(*r[:4], bytes(r[4])) for r in passage_dedup.drop_repeated_passages(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_passages_one_byte_too_short_stay(spark):
    shared = "".join(chr(97 + i * i % 26) + str(i % 10) for i in range(25))
    texts = [f"One text {shared[:49]}| ends", f"Another:{shared[:49]}/ goes on", "short"]
    found = passage_dedup.drop_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in found) == [
        (i, 0, text) for i, text in enumerate(texts)]


def test_similar_texts(docs, texts):
    grams = []
    for _, text in texts:
        words = (text or "").lower().split()
        grams.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [sum(n != m and bool(a & b) and len(a & b) >= 0.8 * len(a | b) for m, b in enumerate(grams))
             for n, a in enumerate(grams)]
    found = Counter((r.doc_id, r.n_links) for r in ngram_join.similar_texts(docs).collect())
    assert found == Counter((i, n) for (i, _), n in zip(texts, links))


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 1300).select(F.col("id").alias("a"), F.lit(1000).cast("long").alias("b"))
    found = dict(map(tuple, components(chain.unionByName(star)).collect()))
    assert found == {i: 0 for i in range(1, 201)} | {i: 1000 for i in range(1001, 1300)}


def test_close_vectors(spark):
    draw = np.random.default_rng(2)
    centre = draw.normal(size=(6, 16))
    vectors = [*(np.repeat(centre, 150, 0) + draw.normal(size=(900, 16)) * 0.15), centre[0], centre[0]]
    rows = [(i, v.astype("float32").tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, []), (2004, [None, 1.0])]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_group_of_vectors_larger_than_a_task(spark):
    """Almost equal vectors share all signs, yet each links with all others."""
    count = embedding_dedup.ROWS_PER_TASK + 2000
    vectors = 1 + np.random.default_rng(8).normal(size=(count, 8)).astype("float32") * 1e-4
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = embedding_dedup.near_duplicates(rows).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in found] == [(count - 1, 0, count)]


def test_close_vectors_within_a_dense_topic(spark):
    """Half of all vectors lie near one direction, and some of them in pairs that are barely close enough."""
    draw = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(draw.normal(size=(12000, 48)))
    vectors[:6000] = unit(vectors[:6000] * 0.3 ** 0.5 + np.eye(48)[0] * 0.7 ** 0.5)
    first = vectors[:1000]
    aside = vectors[1000:2000] - (vectors[1000:2000] * first).sum(axis=1, keepdims=True) * first
    vectors[1000:2000] = 0.905 * first + (1 - 0.905 ** 2) ** 0.5 * unit(aside)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.component_id for r in embedding_dedup.near_duplicates(rows).collect()}
    assert sum(found[i] == found[i + 1000] for i in range(1000)) >= 1000 * embedding_dedup.RECALL
    # Passes stay few in larger tables, however dense they are, since a run is compared whole.
    signs = embedding_dedup.signs_needed(1_000_000)
    assert 16 > signs > 10 and 1 < embedding_dedup.passes_needed(signs) <= 24


def test_runs_longer_than_a_task_lose_no_pair(spark, monkeypatch):
    """All vectors lie in one dense topic, so that each run takes many tasks, and single pairs in it are close."""
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_TASK", 2 * embedding_dedup.BLOCK)
    draw = np.random.default_rng(21)
    vectors = np.eye(32)[0] * 0.85 ** 0.5 + draw.normal(size=(5000, 32)) * (0.15 / 32) ** 0.5
    vectors[2500:] = vectors[:2500] + draw.normal(size=(2500, 32)) * 1e-4
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = 0.99
    links = (unit @ unit.T >= similarity).sum(axis=1) - 1
    assert (links == 1).all()
    # Passes are planned without bringing a sample of the vectors together.
    monkeypatch.setattr(type(rows), "toPandas", None)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(rows, similarity).collect()}
    assert sum(found[i].n_links == 1 and found[i + 2500].component_id == i for i in range(2500)) >= 2500 * embedding_dedup.RECALL


def test_passes_over_many_blocks_find_the_links_of_brute_force(spark):
    """Vectors in clusters of two to 60, wide enough that some pairs of a cluster are close and others are not."""
    draw = np.random.default_rng(12)
    centres = draw.normal(size=(900, 64))
    vectors = np.repeat(centres, np.r_[np.full(870, 10), np.full(30, 60)], axis=0)
    vectors = (vectors + 0.33 * draw.normal(size=vectors.shape)).astype("float32")
    passes = embedding_dedup.passes_needed(embedding_dedup.signs_needed(len(vectors)))
    assert len(vectors) > 8 * embedding_dedup.BLOCK and passes > 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(rows).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i] for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= embedding_dedup.RECALL * links.sum() > 0


def test_mix_meets_targets_and_repeats(spark):
    docs = spark.range(6000).select("id", F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"),
                                    F.when(F.col("id") < 2000, "a").when(F.col("id") < 5900, "b").alias("source"))
    mixed = mixing.mix(docs)
    rows = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.max("copies").alias("most"),
        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert sum(r.target for r in rows.values()) == pytest.approx(sum(r.size for r in rows.values()))
    for row in rows.values():
        assert row.taken == pytest.approx(row.target, abs=10) and row.most <= 3
    assert rows[None].target == 3 * rows[None].size
    assert _rows(mixed) == _rows(mixing.mix(docs.repartition(7)))


def test_tokens_equal_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    made_up = ["aaaaaaa Hahahahaha DON'T we'll 123 !!!??? ΣΑΣ İ x<|endoftext|>y \x1c z", "lalalalalalala" * 50]
    frame = docs.select("doc_id", "text").unionByName(
        docs.sparkSession.createDataFrame([(-1 - i, t) for i, t in enumerate(made_up)], "doc_id long, text string"))
    found = Counter((r.doc_id, bytes(r.ids), r.decoded) for r in bpe.decode(bpe.encode(frame)).collect())
    expected = Counter()
    for i, text in texts + [(-1 - i, t) for i, t in enumerate(made_up)]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert found == expected


def test_personal_data_and_contexts(spark):
    """All addresses and numbers are made up for the test."""
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "6011000000000004",
             "30569309025904", "4222222222222", "5105105105105100"]
    texts = [f"my card number {card} ok" for card in cards * 3]
    texts += ["my card number AB12345678 ok", "a@b.co_d@e.org 1.2.3.4.5 300.1.1.1 +1 (23) 456-789-0", None, "", "1" * 300]
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.stop}" for s in r.spans] for r in personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0] == ["card:15:31"]
    assert found[21] == ["context:15:25"]
    assert found[22] == ["email:0:6", "email:6:14", "ip:15:22", "phone:35:52"]
    assert found[23] == found[24] == found[25] == []


def test_keys_teach_the_name_that_they_follow(spark):
    """All keys are made up for the test. Each planted value is found, and nothing else."""
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    planted = {i: f'word{i} and token = "{key}" so' for i, key in enumerate(keys[:10])} | {10: "Token = \"Zx81-short-7\" here"}
    clean = {20: f"the revision {keys[10]} came later", 21: "order 2024-11-05T12 of part AB1234567", 22: f"build: {keys[11]}"}
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in personal_data.find_personal_data(
        spark.createDataFrame(list((planted | clean).items()), "doc_id long, text string")).collect()}
    assert found == {i: [("context", text.index('"') + 1, text.rindex('"'))] for i, text in planted.items()} | {i: [] for i in clean}


def test_languages_from_text_and_clues(spark):
    """Made-up words of two languages; a short text goes by what is known of its host."""
    draw = random.Random(4)
    syllables = {"en": ["the", "ing", "th", "er"], "de": ["ein", "sch", "ung", "ü"]}
    say = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, say(lang, 40), lang, f"host-{lang}") for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(200, "xx", None, "host-de"), (201, "xx", None, "host-en"), (202, "12 34", "en", "host-en"), (203, None, "de", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language_id.fit_trigrams(language_id.labelled_texts(docs))
    found = {r.doc_id: r for r in language_id.identify(language_id.document_clues(docs), model).collect()}
    assert all(found[i].language == lang and found[i].accepted for i, _, lang, _ in rows[:120])
    assert not found[202].accepted and not found[203].accepted
    assert found[200].language != "en" and found[201].language != "de"


def test_rare_languages_get_a_model(spark):
    """Made-up words: a language with five texts among many, and a common one of which one text is copied often."""
    rows = [(f"common words number {i}", "en") for i in range(400)] + [("copied", "en")] * 400
    rows += [(f"seldne wrote {i}", "rare") for i in range(5)] + [(f"few {i}", "few") for i in range(4)] + [(None, "none")] * 9
    labelled = spark.createDataFrame(rows, "text string, label string")
    assert set(language_id.fit_trigrams(labelled, rows=50)) == {"en", "rare"}
    taken = Counter(r.label for r in language_id.training_texts(labelled, rows=50).collect())
    assert taken["rare"] == 5 and 25 <= taken["en"] <= 100


def test_license_notices(docs):
    """Notices in words that no template has, among them a license made up for the test."""
    notices = {1000: ("Software released under the MIT License.", "MIT"), 1001: ("(c) A. Nobody, all rights reserved", "all rights reserved"),
               1002: ("Licensed under the GNU General Public License, version 2", "GPL"),
               1003: ("This file is released under the license of Sample Town.", "unknown"),
               1004: ("They walked to the town and sat under the trees.", None), 1005: ("...", None)}
    frame = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(
        [(i, f"Some words first.\n\n{text}\nab") for i, (text, _) in notices.items()], "doc_id long, text string"))
    found = license_scan.find_licenses(frame).collect()
    assert len(found) == frame.count()
    assert {r.doc_id: [(n.line, n.family) for n in r.notices] for r in found if r.doc_id in notices} == {
        i: [(2, family)] if family else [] for i, (_, family) in notices.items()}
    assert not any(r.notices for r in found if r.doc_id not in notices)


def test_license_families_are_told_apart(docs):
    """Identifiers, choices and wrapped notices, and licenses without a template."""
    texts = {2000: ("SPDX-License-Identifier: LGPL-2.1-only", ["GPL"]), 2001: ("SPDX-License-Identifier: ISC", ["unknown"]),
             2002: ("# SPDX-License-Identifier: (MIT OR Apache-2.0)", ["Apache", "MIT"]),
             2003: ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", ["GPL"]),
             2004: ("Released under the MIT License or the Apache License, Version 2.0.", ["Apache", "MIT"]),
             2005: ("Permission is hereby granted, free of charge, to any person obtaining a copy of\nthis software and associated "
                    "documentation files, to deal in the Software without restriction", ["MIT"]),
             2006: ("Licensed under the ISC License.", ["unknown"]),
             2007: ("Released under the MIT License.\n\nReleased under the MIT License.", ["MIT", "MIT"])}
    frame = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(
        [(i, f"Some words first.\n\n{text}\n\nab") for i, (text, _) in texts.items()], "doc_id long, text string"))
    found = {r.doc_id: sorted(n.family for n in r.notices) for r in license_scan.find_licenses(frame).collect()}
    assert {i: found[i] for i in texts} == {i: families for i, (_, families) in texts.items()}

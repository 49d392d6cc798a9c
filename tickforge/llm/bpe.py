"""Byte-pair encoding as a walk through a deterministic automaton.

The automaton reads tokens and accepts exactly the right tokenizations. It
starts with one state and a loop for each base symbol. Each merge (u, v), in
order, is one gadget: the state after u is split so that v can no longer follow,
and an arc for the joined token is laid wherever u could start. A state is thus
known by the last token read, and an arc by two tokens. Arcs are worked out from
the gadgets when first needed and kept in a table.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import read, text_or_empty

VOCABULARY = "word_bpe_49k.json"
# Words, and pieces of text between white space, whose tokens a Python worker
# keeps, and as many from before. A piece is soon put together again from its words, so fewer will do.
KEPT_WORDS = 250_000
KEPT_PIECES = 150_000
# Arcs that a worker keeps; tokens have numbers below 2 to the power of the shift.
KEPT_ARCS = 500_000
TOKEN_BITS = 20
NEVER = 1 << 60


def _byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Automaton:
    """Tokenizes words by the merges of a vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], end: str):
        self.end = end
        # Labels by text, and -1 for what only begins one.
        self.labels = {token[:i]: -1 for token in vocabulary for i in range(1, len(token))} | vocabulary
        self.cut: dict[tuple[int, int], int] = {}     # (u, v): the merge after which v can't follow u
        self.born: dict[int, int] = {}                # joined token: the merge that laid its arc
        self.parts: dict[int, tuple[int, int]] = {}
        for order, (left, right) in enumerate(merges):
            self._add_gadget(order, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.spines: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.arcs: dict[int, bool] = {}

    def _add_gadget(self, order: int, left: int, right: int, joined: int) -> None:
        self.cut[left, right] = order
        self.born[joined] = order
        self.parts[joined] = left, right

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The token and its outermost parts on one side, each with the merge that ends it."""
        found, part, ends = [(token, NEVER)], token, NEVER
        while part in self.parts:
            ends = self.born[part]
            part = self.parts[part][side]
            found.append((part, ends))
        return found

    def _lay_arc(self, state: int, token: int) -> bool:
        """Does the state after the token ``state`` have an arc for ``token``?

        It has none if some merge joins the two across their border first. Of
        equal merges the left one comes first.
        """
        for side, at in ((1, state), (0, token)):
            if (side, at) not in self.spines:
                self.spines[side, at] = self._spine(at, side)
        cut, starts = self.cut, self.spines[0, token]
        for left, left_ends in self.spines[1, state]:
            for right, right_ends in starts:
                joins = cut.get((left, right), NEVER)
                if joins < left_ends and joins <= right_ends:
                    return False
        return True

    def tokens(self, word: str) -> list[int]:
        """Token ids of one word, written in byte symbols.

        Exactly one path leads to each place in the word: the arc that ends
        there must leave the state at which it starts.
        """
        size, labels, arcs = len(word), self.labels, self.arcs
        states: list[tuple[int, int] | None] = [(-1, 0)] + [None] * size
        for start in range(size):
            state = states[start][0]
            for stop in range(start + 1, size + 1):
                token = labels.get(word[start:stop] if stop < size else word[start:] + self.end)
                if token is None:
                    break
                if token >= 0 and states[stop] is None:
                    arc = start == 0 or arcs.get(state << TOKEN_BITS | token)
                    if arc is None:
                        if len(arcs) >= KEPT_ARCS:
                            arcs.clear()
                        arc = arcs[state << TOKEN_BITS | token] = self._lay_arc(state, token)
                    if arc:
                        states[stop] = token, start
        path, place = [], size
        while place:
            token, place = states[place]
            path.append(token)
        return path[::-1]


class _Kept(dict):
    """Results by text, worked out when first asked for.

    When it is full it starts again, but takes over what is asked for from the
    texts before, so common ones stay.
    """

    def __init__(self, work_out: Callable[[str], bytes], most: int):
        super().__init__()
        self.work_out, self.most = work_out, most
        self.before: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        found = self.before.get(text)
        if found is None:
            found = self.work_out(text)
        self[text] = found
        return found


class Encoder:
    """Texts to token ids and back, by the settings of a tokenizer file."""

    def __init__(self, definition: str):
        whole = json.loads(definition)
        model = whole["model"]
        self.model = model
        self.added = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.labels = {i: t for t, i in (model["vocab"] | self.added).items()}
        pattern = whole["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.symbols = _byte_symbols()
        self.pieces = _Kept(self._piece, KEPT_PIECES)
        self.tokens = _Kept(self._word, KEPT_WORDS)

    @cached_property
    def automaton(self) -> Automaton:
        """Compiled when first needed: decoding does without."""
        return Automaton(self.model["vocab"], self.model["merges"], self.model["end_of_word_suffix"])

    def _piece(self, piece: str) -> bytes:
        """Token ids of a piece of text without white space."""
        # A capital sigma becomes a plain small one, wherever it stands.
        plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return b"".join(map(self.tokens.__getitem__, self.words.findall(plain)))

    def _word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        return np.array(self.automaton.tokens(symbols), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if "<|" in text:
            parts = self.special.split(text)
            return b"".join(np.uint32(self.added[part]).tobytes() if i % 2 else self._plain(part)
                            for i, part in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        # str.split() also splits at these four, which the tokenizer takes for symbols.
        whole = any(mark in text for mark in "\x1c\x1d\x1e\x1f")
        return b"".join(map(self.pieces.__getitem__, regex.split(r"\s+", text) if whole else text.split()))

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs on the path, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """The worker's encoder, compiled once for all its tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def _definition(spark: SparkSession, folder: str | None):
    """The tokenizer file, read by the driver and sent to each executor once; a few MB at most."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` instead of ``text``: token ids packed as little-endian unsigned 32-bit integers.

    ``folder`` holds the tokenizer file and defaults to ``TOKENIZER_DIR``. Whole
    texts are encoded; null and empty ones have no tokens (empty ``ids``). An
    existing column ``ids`` is replaced.
    """
    definition = _definition(docs.sparkSession, folder)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition.value)
        for texts in batches:
            yield pd.Series([encoder.encode(text) for text in texts], dtype=object)

    return docs.withColumn("ids", ids(text_or_empty("text"))).drop("text")


def decode(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``ids`` as text, separated by spaces; null ids give null."""
    definition = _definition(encoded.sparkSession, folder)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition.value)
        for packed in batches:
            yield pd.Series([None if ids is None else encoder.decode(ids) for ids in packed], dtype=object)

    return encoded.withColumn("decoded", text("ids"))


def encode_and_decode(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` instead of ``text``, as ``encode`` and ``decode`` give them.

    Both come from one pass through the same Python workers, which needs half the memory of one after the other.
    """
    definition = _definition(docs.sparkSession, folder)

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition.value)
        for texts in batches:
            ids = [encoder.encode(text) for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(packed) for packed in ids]}, dtype=object)

    return (docs.withColumn("ids", both(text_or_empty("text"))).drop("text")
            .withColumn("decoded", F.col("ids.decoded")).withColumn("ids", F.col("ids.ids")))


def token_count(ids: str = "ids"):
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of the ids and of the text decoded from them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs).select(
        "doc_id", token_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Personal data: fixed patterns, and identifiers found from the contexts of those.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
They and long hexadecimal keys seed a search for other identifiers: the words before them become lexical
patterns, patterns and the instances they surround score each other in turns,
and identifiers that follow a trusted pattern are reported as ``context``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.tables import read, stored, text_or_empty

_MAILBOX = "[A-Za-z0-9._%+-]"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Patterns by kind in the order of reports. They never try a start or a length
# twice, so long runs of letters or digits take linear time; \G allows a start
# in the middle of a run right after another match.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Runs of eight or more letters and digits with a digit among them.
IDENTIFIER = r"(?<![\p{L}\p{N}_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+(?!\p{L})"
# Keys and access tokens as they are mostly written; a seed, but reported only in a trusted context.
KEY = "^(?=[0-9]*[a-f])[0-9a-f]{32,}$"
# A name that a value is given to tells enough by itself; otherwise the two words before count.
NAMED_VALUE = r"([\p{L}\p{N}_]+\s*[=:]\s*[\"']?)$"
CONTEXT = "context"
KINDS = [*PATTERNS, CONTEXT]

ROUNDS = 3
# A pattern is trusted from this score on, seen with this many different instances.
MIN_SCORE = 0.8
MIN_INSTANCES = 3
CONTEXT_LENGTH = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit doubled and its digits added: the sum ends in 0."""
    singles = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0))
    values = F.transform(singles, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _is_valid(kind: Column, match: Column) -> Column:
    count = F.length(_digits(match))
    return (F.when(kind == "ip", match.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.when(count.between(13, 19), _passes_luhn(_digits(match))).otherwise(False))
            .when(kind == "phone", count.between(9, 15)).otherwise(True))


def _hits(text: Column, kind: str, pattern: str, needed: Column) -> Column:
    """Matches in order, each with the length of the text since the last one and the end of that text."""
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.struct(
        F.length(part).alias("gap"), F.right(part, F.lit(CONTEXT_LENGTH)).alias("before")))
    both = F.arrays_zip(gaps.alias("part"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    hits = F.transform(both, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), x["part"]["gap"].alias("gap"),
        x["part"]["before"].alias("before"), x["match"].alias("match")))
    return F.when(needed, F.filter(hits, lambda x: x["match"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:string,place:int,gap:int,before:string,match:string>>"))


def _located(found: DataFrame) -> DataFrame:
    """One row per match with its place in the text and its lexical pattern, the name or the two words before it."""
    hits = found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    order = Window.partitionBy("row", "kind").orderBy("place")
    stop = F.sum(F.col("gap") + F.length("match")).over(order)
    name = F.nullif(F.regexp_extract("before", NAMED_VALUE, 1), F.lit(""))
    words = F.lower(F.coalesce(name, F.regexp_extract("before", r"((?:[\p{L}\p{N}_]+[^\p{L}\p{N}_]+){1,2})$", 1)))
    return hits.select("row", "kind", "match", (stop - F.length("match")).alias("start"), stop.alias("stop"),
                       F.nullif(words, F.lit("")).alias("pattern"))


def trusted_patterns(instances: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns whose instances are personal data, by mutual scores.

    ``instances`` has ``pattern``, ``match`` and ``seed``. Seeds score 1. In
    each round a pattern's score is the mean score of its instances, with one
    failure assumed, and another instance's the best of its patterns.
    """
    graph = stored(instances.where("pattern IS NOT NULL").groupBy("pattern", "match")
                   .agg(F.max(F.col("seed").cast("double")).alias("seed")), "pattern_graph")
    scores = graph.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = scores.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"),
                                                 F.count("*").alias("instances"))
        matches = (graph.join(patterns, "pattern").groupBy("match")
                   .agg(F.greatest(F.max("seed"), F.max("trust")).alias("score")))
        scores = stored(graph.join(matches, "match"), "pattern_scores")
    return (scores.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"),
                                          F.count("*").alias("instances"))
            .where((F.col("trust") >= MIN_SCORE) & (F.col("instances") >= MIN_INSTANCES)).select("pattern"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with ``spans``: kind, start, stop, in code points from 0.

    ``docs`` needs ``doc_id`` and ``text``. Spans are ordered by kind (email,
    ip, card, phone, context), then start. Matches of one kind do not overlap;
    kinds may overlap, except that ``context`` spans touch no other. Null and
    empty texts have none; rows that share an id are searched each for itself.
    """
    text = text_or_empty("text")
    has_digit = text.rlike("[0-9]")
    needed = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.concat(*[_hits(text, kind, pattern, needed.get(kind, has_digit))
                   for kind, pattern in (PATTERNS | {CONTEXT: IDENTIFIER}).items()]).alias("hits")), "pattern_matches")
    located = stored(_located(found).where(_is_valid(F.col("kind"), F.col("match"))), "located_matches")

    # An identifier that touches a base span is that span's text again, so no new one.
    before = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(1, Window.unboundedFollowing)
    base = F.col("kind") != CONTEXT
    apart = (located.withColumn("reached", F.max(F.when(base, F.col("stop"))).over(before))
             .withColumn("next", F.min(F.when(base, F.col("start"))).over(after))
             .where(base | (F.coalesce("reached", F.lit(0)) <= F.col("start"))
                    & (F.coalesce("next", F.col("stop")) >= F.col("stop"))).drop("reached", "next"))
    trusted = trusted_patterns(apart.select("pattern", "match", (base | F.col("match").rlike(KEY)).alias("seed")))
    spans = apart.where(base).unionByName(apart.where(~base).join(trusted, "pattern", "left_semi").select(*apart.columns))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_row = spans.groupBy(F.col("row").alias("_row")).agg(
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "stop", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<order:bigint,start:bigint,stop:bigint,kind:string>>")
    return (found.select("row", "doc_id").join(per_row, F.col("row") == F.col("_row"), "left")
            .select("doc_id", F.transform(F.coalesce("spans", none), lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))).alias("spans")))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of spans by kind, a digest of those found by fixed pattern, and all spans."""
    found = find_personal_data(read(spark, tables_dir, "documents"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts,
                        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != CONTEXT)), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))

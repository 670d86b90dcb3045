"""Secrets in texts: fixed key formats, and values that would be hard to guess.

Fixed patterns find assignments to credential names, access keys and long
hexadecimal strings.  Beyond them, every value in a credential context is
priced as a password attacker would see it: the cheapest way to spell it from
common words, dates, repeats, keyboard walks and single characters tried in
turn.  Values that stay expensive are reported as well; placeholders such as
``changeme`` are cheap and are not.

The common words are those of the credential values of the whole corpus: what
many documents use as a value is what an attacker tries first.  Copies of a
document are one use, so a secret stays one however often its text is copied.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.llm.shingles import shingle_hashes, word_hashes
from bylines.session import materialize

#: Span kinds in reporting order; ``guess`` marks values found by their cost.
KINDS = ("assign", "access", "hex", "guess")

#: Values that need at least 10 to this power guesses are secrets.
LEAST_COST = 10.0

#: A letter run is a common word if it stands in this many different values, or
#: in this many different surroundings.  Both count as :func:`_evenly` does.
LEAST_VALUES = 2
LEAST_SURROUNDINGS = 5
#: Characters on either side of a value that are its surroundings.
SURROUNDING = 300
LONGEST_WORD = 24
#: Letters of a value in which words are looked up at a time.
STRETCH = 200

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_LEAST_ASSIGNED = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?<![a-z])[a-z]+[_-]?key)"""
                      r"""["']?\s{0,4}(?:[:=]|\bis\b)\s{0,4}["']?([^\s"'<>]{6,})""",
                      re.ASCII | re.IGNORECASE)
_find_letters = regex.compile(r"\p{L}{3,}").findall
_CLOSING = ".,;:)]}"
#: A text without any of these has no assignment and no credential context.
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key")

_DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
_DATE_COST, _YEAR_COST = math.log10(365 * 120), math.log10(120)
_REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.DOTALL)
#: Digits and signs that stand for letters in words.
_SUBSTITUTES = str.maketrans("4@301!$57", "aaeoiisst")
#: Rows of the usual keyboard; each row is shifted by half a key.
_KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEYS = {key: (2 * x + y, y) for y, row in enumerate(_KEYBOARD) for x, key in enumerate(row)}
_WALK_START, _WALK_STEP = math.log10(len(_KEYS)), math.log10(2)

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("value", T.StringType())])

_FOUND = T.StructType([*SPAN, T.StructField("around", T.LongType())])


def candidate_spans(text: str) -> Iterator[tuple[str, int, int, str | None]]:
    """Spans of the fixed formats, and every credential value.

    A value is a ``guess`` to be priced, or ``known`` if an assignment covers it all.
    """
    hints = text.lower()
    if any(hint in hints for hint in _HINTS):
        taken = []
        for found in _ASSIGN.finditer(text):
            if len(found[2]) >= _LEAST_ASSIGNED:
                taken.append(found.span())
                yield "assign", *found.span(), None
        after = iter([*taken, (math.inf, math.inf)])
        start, end = next(after)
        for found in _CONTEXT.finditer(text):
            while end <= found.start(1):
                start, end = next(after)
            # Signs that close a sentence or a list are no part of the value.
            inside = start <= found.start(1) and found.start(1) + len(found[1].rstrip(_CLOSING)) <= end
            yield "known" if inside else "guess", *found.span(1), found[1]
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for found in pattern.finditer(text):
            yield kind, *found.span(), None


def _walks(value: str) -> Iterator[tuple[int, int]]:
    """Runs of at least three keys in which each key lies beside the one before."""
    places = [_KEYS.get(char) for char in value]
    start = 0
    for i in range(1, len(places) + 1):
        here, before = places[i] if i < len(places) else None, places[i - 1]
        if not (here and before and here != before
                and abs(here[0] - before[0]) <= 2 and abs(here[1] - before[1]) <= 1):
            if i - start >= 3:
                yield start, i
            start = i


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Power of ten of the guesses that the cheapest spelling of ``value`` needs.

    ``ranks`` gives common lower-case words their rank from 1.  The cost of a
    segment is the size of the list it would be found in; characters outside
    any segment are tried one by one from their character class.
    """
    lower = value.lower()
    if len(lower) != len(value):
        lower = value
    ends: list[list[tuple[int, float]]] = [[] for _ in range(len(value) + 1)]
    for found in _DATE.finditer(value):
        ends[found.end()].append((found.start(), _DATE_COST if len(found[0]) > 4 else _YEAR_COST))
    for found in _REPEAT.finditer(value):
        times = len(found[0]) // len(found[1])
        ends[found.end()].append((found.start(), 2 * len(found[1]) + math.log10(times)))
    for start, end in _walks(lower):
        ends[end].append((start, _WALK_START + _WALK_STEP * (end - start)))
    plain = _plain(value)
    cost = [0.0]
    for end in range(1, len(value) + 1):
        char = value[end - 1]
        size = 10 if char.isdigit() else 26 if char.isalpha() else 33
        best = cost[end - 1] + math.log10(size)
        for start, price in ends[end]:
            best = min(best, cost[start] + price)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            rank = ranks.get(plain[start:end])
            if rank:
                varied = plain[start:end] != value[start:end]
                best = min(best, cost[start] + math.log10(rank + 1) + 0.5 * varied)
        cost.append(best)
    return cost[-1]


def surroundings(text: str, start: int, end: int) -> int:
    """A key of the words around a value, which most copies share even if they were edited."""
    around = [word_hashes(part) for part in (text[max(0, start - SURROUNDING):start], text[end:end + SURROUNDING])]
    return int(shingle_hashes(np.concatenate(around), 3).min(initial=np.iinfo(np.uint64).max).view(np.int64))


def _evenly(count: str) -> Column:
    """How many keys there are, if one with most of the uses counts for all of them.

    Equal numbers of uses give the number of keys.  A text copied a thousand
    times, with a few copies changed, still counts as little more than one.
    """
    return F.sum(count) * F.sum(count) / F.sum(F.col(count) * F.col(count))


def common_words(found: DataFrame) -> DataFrame:
    """``word, rank`` for the letter runs that independent credential values share."""
    values = found.select("_row", F.explode("spans").alias("span")).where("span.value IS NOT NULL")
    words = (values.select("_row", F.lower("span.value").alias("value"), "span.around")
             .select("_row", "value", "around", F.explode(F.split("value", r"[^\p{L}]+")).alias("word"))
             .where(f"length(word) BETWEEN 3 AND {LONGEST_WORD}"))
    # A text uses a word once, whatever the number of its values.
    uses = words.groupBy("word", "_row").agg(
        F.min(F.xxhash64(F.regexp_replace("value", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))).alias("value"),
        F.min("around").alias("around"))
    uses = uses.groupBy("word", "value", "around").agg(F.count("*").cast("double").alias("copies"))
    # Copies of a text add nothing to its value; among surroundings they show which are those of copies.
    keys = uses.select("word", F.inline(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("value").alias("key"), F.lit(1.0).alias("n")),
        F.struct(F.lit(1).alias("kind"), F.col("around").alias("key"), F.col("copies").alias("n")))))
    even = (keys.groupBy("word", "kind", "key").agg(F.sum("n").alias("n"))
            .groupBy("word", "kind").agg(_evenly("n").alias("even")))
    least = F.when(F.col("kind") == 0, LEAST_VALUES).otherwise(LEAST_SURROUNDINGS)
    common = materialize(even.groupBy("word").agg(
        F.max(F.col("even") >= least - 1e-9).alias("common"), F.round(F.max("even")).cast("long").alias("uses"))
        .where("common").select("word", "uses"))
    # Words of equal use share the rank of the last of them; there are few different numbers of uses.
    ranks = common.groupBy("uses").agg(F.count("*").alias("n")).select("uses", F.sum("n").over(
        Window.orderBy(F.desc("uses"))).alias("rank"))
    return common.join(F.broadcast(ranks), "uses").select("word", "rank")


@F.arrow_udf(T.ArrayType(_FOUND))
def _candidates(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        rows.append([{"kind": kind, "start": start, "end": end, "value": value,
                      "around": None if value is None else surroundings(text, start, end)}
                     for kind, start, end, value in candidate_spans(text or "")])
    return pa.array(rows, pa.list_(pa.struct([
        ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
        ("around", pa.int64())])))


def _plain(value: str) -> str:
    """A value in lower case with letters for their substitutes, of the same length."""
    lower = value.lower()
    return (lower if len(lower) == len(value) else value).translate(_SUBSTITUTES)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _letter_runs(values: pa.Array) -> pa.Array:
    """The letters of each value in stretches that overlap by a word, so that no word is cut."""
    return pa.array([[run[start:start + STRETCH + LONGEST_WORD - 1]
                      for run in _find_letters(_plain(value)) for start in range(0, len(run) - 2, STRETCH)]
                     for value in values.to_pylist()], pa.list_(pa.string()))


def _possible_words(values: DataFrame) -> DataFrame:
    """``value_key, word`` for all parts of the values that can be words, one row at a time."""
    runs = values.select("value_key", F.explode(_letter_runs("value")).alias("run"))
    rests = (runs.select("value_key", "run", F.explode(F.sequence(F.lit(1), F.length("run") - 2)).alias("start"))
             .select("value_key", F.substring("run", F.col("start"), F.lit(LONGEST_WORD)).alias("rest")))
    return (rests.select("value_key", "rest", F.explode(F.sequence(F.lit(3), F.length("rest"))).alias("letters"))
            .select("value_key", F.substring("rest", F.lit(1), F.col("letters")).alias("word")))


@F.arrow_udf(T.BooleanType())
def _expensive(values: pa.Array, words: pa.Array) -> pa.Array:
    return pa.array([guess_cost(value, {one["word"]: one["rank"] for one in known or ()}) >= LEAST_COST
                     for value, known in zip(values.to_pylist(), words.to_pylist(), strict=True)], pa.bool_())


def _secrets(found: DataFrame) -> DataFrame:
    """``_secret_row, _secrets``: the expensive values of each row that has some."""
    guesses = (found.select("_row", F.explode("spans").alias("span")).where("span.kind = 'guess'")
               .select("_row", F.col("span.value").alias("value")).distinct())
    values = guesses.select("value").distinct().withColumn("value_key", F.xxhash64("value"))
    known = (_possible_words(values).join(common_words(found), "word").groupBy("value_key")
             .agg(F.collect_set(F.struct("word", "rank")).alias("words")))
    secret = values.join(known, "value_key", "left").where(_expensive("value", "words")).select("value")
    return (guesses.join(secret, "value").groupBy(F.col("_row").alias("_secret_row"))
            .agg(F.collect_set("value").alias("_secrets")))


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``spans``: array of (kind, start, end, value).

    Offsets count code points, the end is exclusive; ``value`` is set for
    spans found by their guess cost.  Null and empty texts have no spans.  A
    column named ``spans`` is replaced.
    """
    found = materialize(docs.withColumn("spans", _candidates(text)).drop(text)
                        .withColumn("_row", F.monotonically_increasing_id()))
    order = {kind: i for i, kind in enumerate(KINDS)}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    judged = found.join(_secrets(found), F.col("_row") == F.col("_secret_row"), "left")
    kept = F.filter("spans", lambda span: span["value"].isNull() | (
        (span["kind"] == "guess") & F.coalesce(F.array_contains("_secrets", span["value"]), F.lit(False))))
    in_order = F.array_sort(kept, lambda a, b: F.coalesce(
        F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)),
        F.signum(rank[a["kind"]] - rank[b["kind"]])).cast("int"))
    spans = F.transform(in_order, lambda span: F.struct(*(span[name].alias(name) for name in SPAN.names)))
    return judged.withColumn("spans", spans).drop("_row", "_secret_row", "_secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "guess")
    return secret_spans(docs).select(
        "doc_id", *(counted(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))

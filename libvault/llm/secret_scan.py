"""Finding secrets in texts with patterns and character Markov models, all in Spark SQL functions."""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
WORD = r"[A-Za-z][A-Za-z_-]{5,}"
# Where the words of a path, a compound or a camel-case name meet, and what is too short to be a key.
JOINT = r"[+/_=-]+|(?<=[a-z]{3})(?=[A-Z][a-z])|(?<=[a-z]{4})(?=[0-9])"
SHORT_PART = r"(?<![^ ])[^ ]{1,11}(?![^ ])"

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ALPHABET = string.ascii_letters + string.digits + "+/_=-"


_SPAN = "struct<start: int, end: int>"
_BLOCK = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all earlier ones joined, from 0: by adding up, or the greatest.

    Higher-order functions copy what they carry along, so a long array is worked out in blocks.
    """
    zero, last = F.lit(0), F.greatest(F.floor((F.size(values) - 1) / _BLOCK).cast("int"), F.lit(0))
    blocks = F.transform(F.sequence(zero, last), lambda j: F.slice(values, j * _BLOCK + 1, _BLOCK))

    def in_blocks(blocks: Column) -> Column:
        return _bound(F.transform(blocks, lambda b: F.aggregate(b, zero, join)), lambda totals: F.flatten(F.transform(
            blocks, lambda b, j: _bound(F.aggregate(F.slice(totals, 1, j), zero, join), lambda first: F.transform(
                b, lambda x, k: F.aggregate(F.slice(b, 1, k), first, join))))))

    return _bound(blocks, in_blocks)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _steps(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` (``hit``), each with the text since the last one (``gap``)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit")), 1, F.size(found))


def _matches(text: Column, pattern: str) -> Column:
    """Spans (start, end) of all non-overlapping matches, in code points.

    The text between the matches gives their places, since Spark returns only
    the matched text of repeated matches.
    """
    def spans(steps: Column) -> Column:
        size = F.transform(steps, lambda x: F.length(x["gap"]) + F.length(x["hit"]))
        placed = F.arrays_zip(steps.alias("step"), _bound(size, lambda v: _before(v, lambda a, b: a + b)).alias("at"))
        return F.transform(placed, lambda x: _span(x["at"] + F.length(x["step"]["gap"]),
                                                   x["at"] + F.length(x["step"]["gap"]) + F.length(x["step"]["hit"])))

    return F.when(text.rlike(pattern), _bound(_steps(text, pattern), spans)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _blanked(text: Column, pattern: str, secret: Callable[[Column], Column] = lambda hit: F.lit(True)) -> Column:
    """The text with the matches that are secrets turned into spaces, so that all places stay."""
    parts = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")),
                        lambda x: F.concat(x["gap"], F.coalesce(F.when(secret(x["hit"]), F.repeat(F.lit(" "), F.length(x["hit"])))
                                                                .otherwise(x["hit"]), F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")))


def labelled_samples(docs: DataFrame, sample_docs: int = 20_000) -> DataFrame:
    """(value, secret): random strings and ordinary words, drawn from a bounded part of ``docs``.

    Random strings are the long values that follow words such as ``token =``, and
    the SHA-256 of each drawn text in base64. Ordinary words are runs of letters.
    About ``sample_docs`` rows are drawn by a hash of their id.
    """
    share = min(1.0, sample_docs / max(docs.count(), 1))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).select(text.alias("t"))
    values = F.filter(F.regexp_extract_all("t", F.lit(ASSIGNED), F.lit(2)),
                      lambda v: (F.length(v) >= 16) & v.rlike("[0-9]"))
    digest = F.array(F.base64(F.unhex(F.sha2("t", 256))))
    words = F.regexp_extract_all("t", F.lit(WORD), F.lit(0))
    return (drawn.select(F.explode(F.concat(values, digest)).alias("value"), F.lit(True).alias("secret"))
            .unionByName(drawn.select(F.explode(words).alias("value"), F.lit(False).alias("secret"))))


def train_log_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair: random string against ordinary word.

    Two first-order Markov models over ``ALPHABET``. What follows a character is
    smoothed towards how common each character is in that class at all. Spark
    counts the pairs; at most two times the square of the alphabet reach the driver.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, 2))
    counts = {(r.secret, r.pair): r["count"] for r in
              samples.filter(F.length("value") > 1).select("secret", F.explode(pairs).alias("pair"))
              .groupBy("secret", "pair").count().collect()}
    out = {}
    for secret, sign in ((True, 1), (False, -1)):
        follows = {b: sum(counts.get((secret, a + b), 0) for a in ALPHABET) + 0.5 for b in ALPHABET}
        total = sum(follows.values())
        for a in ALPHABET:
            row = sum(counts.get((secret, a + b), 0) for b in ALPHABET)
            for b in ALPHABET:
                chance = (counts.get((secret, a + b), 0) + 10 * follows[b] / total) / (row + 10)
                out[a + b] = out.get(a + b, 0.0) + sign * math.log(chance)
    return list(out.values())


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the ratios over all character pairs of ``value``; pairs with a space count nothing."""
    # One foldable text keeps the plan small; Spark turns it into an array once.
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"),
                         F.slice(codes, 2, F.size(codes) - 1).alias("b"))
    return F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.when(
        (p["a"] >= 0) & (p["b"] >= 0), F.get(table, p["a"] * len(ALPHABET) + p["b"])).otherwise(0.0))


def secret_spans(text: Column, ratios: list[float], least_ratio: float = 12.0) -> Column:
    """All secrets of a text as an array of (start, rank in ``KINDS``, end), in order.

    Fixed patterns give the first three kinds. ``random`` spans are runs of 16 or more key
    characters, letters among them, outside the other spans, whose log-likelihood ratio is
    at least ``least_ratio``. A run may be a path or a name made of words, so only its parts
    of 12 or more characters between places where words would meet count. A null text has none.
    """
    def assigned(text: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2))
        spans = F.arrays_zip(_matches(text, ASSIGNED).alias("span"), values.alias("value"))
        return F.when(text.rlike(ASSIGNED), F.transform(F.filter(spans, lambda x: F.length(x["value"]) >= 6),
                                                        lambda x: x["span"])).otherwise(F.array().cast(f"array<{_SPAN}>"))

    def unusual(value: Column) -> Column:
        judged = F.regexp_replace(F.regexp_replace(value, JOINT, " "), SHORT_PART, "")
        return judged.rlike("[A-Za-z]") & (log_ratio(judged, ratios) >= F.lit(least_ratio))

    def random(text: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
        spans = F.arrays_zip(_matches(text, CANDIDATE).alias("span"), values.alias("value"))
        return F.when(text.rlike(CANDIDATE), F.transform(F.filter(spans, lambda x: unusual(x["value"])),
                                                         lambda x: x["span"])).otherwise(F.array().cast(f"array<{_SPAN}>"))

    def every(text: Column) -> Column:
        def long_value(hit: Column) -> Column:
            return F.length(F.regexp_extract(hit, ASSIGNED, 2)) >= 6

        rest = _blanked(_blanked(text, ASSIGNED, long_value), ACCESS_KEY)
        return F.array_sort(F.concat(
            _of_kind(assigned(text), "assign"), _of_kind(_matches(text, ACCESS_KEY), "access"),
            _of_kind(_matches(text, HEX_RUN), "hex"),
            _of_kind(_bound(rest, lambda r: _bound(_blanked(r, HEX_RUN), random)), "random")))

    return _bound(F.coalesce(text.cast("string"), F.lit("")), every)


def scan_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """The rows of ``docs`` with a further column ``secret_spans`` (see :func:`secret_spans`).

    Without ``ratios`` the Markov models are trained on :func:`labelled_samples`.
    An existing column of that name is replaced.
    """
    if ratios is None:
        ratios = train_log_ratios(labelled_samples(docs))
    return docs.withColumn("secret_spans", secret_spans(F.col("text"), ratios))


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    def joined(cut: Callable[[Column, Column], Column]) -> Column:
        ends = F.transform(spans, lambda s: s["end"])
        reached = F.arrays_zip(spans.alias("span"), _bound(ends, lambda v: _before(v, lambda a, b: F.greatest(a, b))).alias("at"))
        gaps = F.filter(reached, lambda x: x["span"]["start"] >= x["at"])
        return F.concat(F.array_join(F.transform(gaps, lambda x: F.concat(
            cut(x["at"], x["span"]["start"] - x["at"]), F.lit(mark))), ""), cut(F.array_max(ends), F.length(text) - F.array_max(ends)))

    def characters(chars: Column, start: Column, size: Column) -> Column:
        places = F.sequence(start, start + size - 1)
        return F.when(size > 0, F.array_join(F.transform(places, lambda i: F.get(chars, i)), "")).otherwise("")

    # Finding a place in a text takes time by its distance; with many spans the text is split once instead.
    few = joined(lambda start, size: F.substring(text, start + 1, size))
    many = _bound(F.split(text, ""), lambda chars: joined(lambda start, size: characters(chars, start, size)))
    return F.when(F.size(spans) > 100, many).when(F.size(spans) > 0, few).otherwise(text)

"""Quality rules: a decision list learned from labelled text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from libvault.llm.words import (
    WHITE_BYTES,
    by_parts,
    count_bytes,
    split_words,
    text_bytes,
    window_hashes,
    windows_inside,
)
from libvault.session import ship_package

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_marks", "n_digits")


def _repeated_words(texts: pa.Array) -> np.ndarray:
    """Words of each text in a three-word window that the text has twice or more."""
    words = split_words(texts)
    starts = windows_inside(words, 3)
    text = words.text
    keys = window_hashes(words.hash, [0, 1, 2], 4)[starts] ^ text[starts].astype(np.uint64)
    order = np.lexsort((keys, text[starts]))
    same = (np.diff(keys[order]) == 0) & (np.diff(text[starts][order]) == 0)
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words.hash) + 1, bool)
    for k in range(3):
        covered[starts[twice] + k] = True
    total = np.concatenate([[0], np.cumsum(covered[:-1])])
    return total[words.first[1:]] - total[words.first[:-1]]


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and those among them equal to an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _statistics(texts: pa.Array) -> pa.Array:
    data, bounds = text_bytes(texts)
    lines = np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    chars = np.diff(bounds) - count_bytes(data, bounds, range(128, 192))
    found = {
        "n_words": np.diff(split_words(texts).first),
        "word_chars": chars - count_bytes(data, bounds, bytes(WHITE_BYTES)),
        "n_symbols": count_bytes(data, bounds, b"#*$%&|<>"),
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": _repeated_words(texts),
        "n_lines": lines[:, 0],
        "n_capitals": count_bytes(data, bounds, range(65, 91)),
        "n_marks": count_bytes(data, bounds, b"!?"),
        "n_digits": count_bytes(data, bounds, range(48, 58)),
    }
    return pa.StructArray.from_arrays([pa.array(found[s], pa.int64()) for s in STATISTICS], STATISTICS)


def text_statistics(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with whole-text statistics in a struct column ``statistics``.

    ``word_chars`` are code points in words, ``n_symbols`` the characters of
    ``#*$%&|<>``, ``n_dup_lines`` lines equal to an earlier one, ``n_repeat_words``
    words in three-word windows found twice or more. A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    kind = "struct<" + ", ".join(f"{name}: bigint" for name in STATISTICS) + ">"
    statistics = arrow_udf(lambda texts: by_parts(_statistics, texts), returnType=kind)
    return docs.withColumn("statistics", statistics(F.col("text").cast("string")))


def features() -> dict[str, Column]:
    """What the learned conditions may test, from ``statistics``."""
    words = F.greatest("statistics.n_words", F.lit(1))
    chars = F.greatest("statistics.word_chars", F.lit(1))
    return {
        "words": F.col("statistics.n_words").cast("double"),
        "word_length": F.col("statistics.word_chars") / words,
        "symbols_per_word": F.col("statistics.n_symbols") / words,
        "repeated_words": F.col("statistics.n_repeat_words") / words,
        "repeated_lines": F.col("statistics.n_dup_lines") / F.greatest("statistics.n_lines", F.lit(1)),
        "capitals": F.col("statistics.n_capitals") / chars,
        "marks_per_word": F.col("statistics.n_marks") / words,
        "digits": F.col("statistics.n_digits") / chars,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.limit if self.above else values <= self.limit

    def column(self, known: dict[str, Column]) -> Column:
        value = known[self.feature]
        return value > F.lit(self.limit) if self.above else value <= F.lit(self.limit)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(table), bool)


def _best_condition(table: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain over the rows still covered."""
    best, found = 0.0, None
    base = np.log2(max(bad.mean(), 1e-9))
    for name in table.columns:
        order = np.argsort(table[name].to_numpy(), kind="stable")
        values, hits = table[name].to_numpy()[order], np.cumsum(bad[order])
        cut = np.flatnonzero(values[1:] > values[:-1])
        if not len(cut):
            continue
        below, n_below = hits[cut], cut + 1
        for above, p, n in ((False, below, n_below), (True, hits[-1] - below, len(values) - n_below)):
            gain = p * (np.log2(np.maximum(p / n, 1e-9)) - base)
            k = int(np.argmax(gain))
            if gain[k] > best:
                best = float(gain[k])
                found = Condition(name, above, float((values[cut[k]] + values[cut[k] + 1]) / 2))
    return best, found


def learn_rejections(table: pd.DataFrame, bad: np.ndarray, least_precision: float = 0.95,
                     least_rows: int = 5, most_conditions: int = 4) -> list[Rule]:
    """Learn an ordered list of rules that recognise bad rows, by sequential covering.

    Two thirds of the rows grow each rule, condition by condition; the last third
    prunes it, dropping final conditions while that does not lower the rule's
    worth. A rule is kept if at least ``least_precision`` of what it covers is bad;
    its rows then leave the table, and the next rule is grown. Without bad rows,
    or without a good enough rule, the list is empty.
    """
    rules: list[Rule] = []
    part = np.random.default_rng(7).permutation(len(table)) % 3 == 0
    left = np.ones(len(table), bool)
    while (bad & left).sum() >= least_rows:
        grow, rule = left & ~part, ()
        while len(rule) < most_conditions:
            inside = grow.copy()
            inside[grow] = covers(rule, table[grow])
            if not bad[inside].any() or bad[inside].all():
                break
            _, condition = _best_condition(table[inside], bad[inside])
            if condition is None:
                break
            rule += (condition,)

        def worth(candidate: Rule) -> float:
            hit = covers(candidate, table) & left & part
            return (2 * bad[hit].sum() - hit.sum()) / max(hit.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = covers(rule, table) & left
        if not rule or hit.sum() < least_rows or bad[hit].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that fits a row of statistics (from 0), else null."""
    known = features()
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        fits = rule[0].column(known)
        for condition in rule[1:]:
            fits = fits & condition.column(known)
        out = F.when(fits, F.lit(i)).otherwise(out)
    return out


def base_failed() -> Column:
    """Under 50 words, or over half of them in three-word windows that repeat."""
    words, repeated = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def learn_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> list[Rule]:
    """Learn rejection rules from labelled documents that pass :func:`base_failed`.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The driver learns from
    the statistics of about ``sample_rows`` documents at most, drawn by a hash of
    their id.
    """
    known = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, sample_rows / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    table = (text_statistics(docs.select("doc_id", "text").join(drawn, "doc_id")).filter(~base_failed())
             .select("doc_id", "quality", *[c.alias(name) for name, c in features().items()]).toPandas()
             .sort_values("doc_id", kind="stable", ignore_index=True).drop(columns="doc_id"))
    return learn_rejections(table.drop(columns="quality"), (table["quality"] == 0).to_numpy())


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` with ``statistics``, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the learned rule that rejects the row, else null; a row
    is kept if neither it nor the fixed limits reject it. Null and empty texts
    have no words and fail; repeated rows are judged alike. Existing columns of
    these names are replaced.
    """
    return (text_statistics(docs).withColumn("base_failed", base_failed())
            .withColumn("rule", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))

"""Toxicity scores from a small recurrent network over character and word inputs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from libvault.llm.words import Words, by_parts, mix, parts_of, split_words
from libvault.session import ship_package

WINDOW, STEP, HIDDEN = 64, 32, 8
PREFIXES, INNER = (2, 3, 4, 5, 6), 5
N_INPUTS = len(PREFIXES) + 2
_TABLE = 1 << 20
_WINDOWS_AT_ONCE = 4096


def _leading(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes at each place, as one number."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    return eight[at] & np.uint64((1 << 8 * size) - 1)


def _units(words: Words, chosen: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each input, (index into ``chosen``, table place) of the units a word has.

    Inputs are the word itself, its first two to six bytes, and every run of five
    bytes inside it.
    """
    start, size = words.start[chosen], (words.end - words.start)[chosen]
    out = [(np.arange(len(chosen)), words.hash[chosen])]
    for k in PREFIXES:
        has = np.flatnonzero(size >= k)
        out.append((has, mix(_leading(words, start[has], k) + np.uint64(k << 56))))
    runs = np.maximum(size - INNER + 1, 0)
    owner = np.repeat(np.arange(len(chosen)), runs)
    place = start[owner] + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    out.append((owner, mix(_leading(words, place, INNER))))
    return [(i, (keys % np.uint64(_TABLE)).astype(np.int64)) for i, keys in out]


def count_evidence(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Log-odds of toxic texts for each unit, from the texts that have it; a row per input.

    Texts are counted a megabyte at a time, since every run of bytes in them is a unit.
    """
    n = np.array([(~toxic).sum(), toxic.sum()], float)
    seen_in = np.zeros((2, N_INPUTS, _TABLE), np.int32)
    for part in parts_of(texts, 1 << 20):
        words, label = split_words(texts[part], plain=True), toxic[part]
        text = words.text
        for row, (owner, place) in enumerate(_units(words, np.arange(len(words.hash)))):
            seen = np.unique(text[owner] * np.int64(_TABLE) + place)
            np.add.at(seen_in, (label[seen // _TABLE].astype(np.int64), row, seen % _TABLE), 1)
    out = np.zeros((N_INPUTS, _TABLE), np.float32)
    for row, (good, bad) in enumerate(zip(*seen_in)):
        odds = np.log((bad + 0.5) / (n[1] + 1)) - np.log((good + 0.5) / (n[0] + 1))
        # Units of one or two texts say little; their odds are drawn towards zero.
        out[row] = np.where(bad + good > 0, odds * (bad + good) / (bad + good + 4), 0) / 4
    return out


def word_inputs(words: Words, evidence: np.ndarray) -> np.ndarray:
    """Each word's input vector, worked out once per distinct word."""
    _, chosen, back = np.unique(words.hash, return_index=True, return_inverse=True)
    out = np.zeros((len(chosen), N_INPUTS), np.float32)
    for column, (owner, place) in enumerate(_units(words, chosen)):
        if column < N_INPUTS - 1:
            out[owner, column] = evidence[column, place]
        elif len(owner):
            heads = np.flatnonzero(np.concatenate([[True], np.diff(owner) > 0]))
            out[owner[heads], column] = np.maximum.reduceat(evidence[column, place], heads)
    return out[back]


def window_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of all overlapping windows; a text without words has one, too."""
    size = np.diff(first)
    count = 1 + np.maximum(0, -(-(size - WINDOW) // STEP))
    text = np.repeat(np.arange(len(size)), count)
    return text, first[text] + STEP * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))


def _window_inputs(inputs: np.ndarray, first: np.ndarray, text: np.ndarray,
                   start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs as (place, window, input) and which places hold a word."""
    at = start + np.arange(WINDOW)[:, None]
    real = at < first[text + 1]
    padded = np.concatenate([inputs, np.zeros((1, N_INPUTS), np.float32)])
    return padded[np.where(real, at, len(inputs))], real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one per direction, under attention pooling."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        def make(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"v": make(2 * HIDDEN), "w": make(2 * HIDDEN), "c": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"W{d}": make(N_INPUTS, 3 * HIDDEN), f"U{d}": make(HIDDEN, 3 * HIDDEN),
                       f"b{d}": np.zeros(3 * HIDDEN, np.float32)}

    def _run(self, x: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """Hidden states of one direction; ``keep`` collects what training needs."""
        n = HIDDEN
        driven = x @ self.p[f"W{d}"] + self.p[f"b{d}"]
        h = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((len(x), x.shape[1], n), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            own = h @ self.p[f"U{d}"]
            gates = _sigmoid(driven[t, :, :2 * n] + own[:, :2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(driven[t, :, 2 * n:] + reset * own[:, 2 * n:])
            if keep is not None:
                keep.append((t, h, update, reset, new, own[:, 2 * n:]))
            h = new + update * (h - new)
            out[t] = h
        return out

    def logits(self, x: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps = {d: [] if keep is not None else None for d in "fb"}
        h = np.concatenate([self._run(x, d, steps[d]) for d in "fb"], 2)
        score = np.where(real, h @ self.p["v"], -1e9)
        score = np.exp(score - score.max(0)) * real
        weight = score / np.maximum(score.sum(0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", weight, h)
        if keep is not None:
            keep |= {"steps": steps, "h": h, "weight": weight, "pooled": pooled}
        return pooled @ self.p["w"] + self.p["c"]

    def gradients(self, x: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss by backpropagation through time."""
        keep: dict = {}
        off = (_sigmoid(self.logits(x, real, keep)) - wanted) / len(wanted)
        h, weight, n = keep["h"], keep["weight"], HIDDEN
        g = {"w": keep["pooled"].T @ off, "c": off.sum(keepdims=True)}
        d_pooled = off[:, None] * self.p["w"]
        share = np.einsum("tnh,nh->tn", h, d_pooled)
        d_score = weight * (share - (weight * share).sum(0))
        g["v"] = np.einsum("tn,tnh->h", d_score, h)
        d_h = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["v"]
        for k, d in enumerate("fb"):
            into, U = d_h[:, :, k * n:(k + 1) * n], self.p[f"U{d}"]
            g |= {f"W{d}": np.zeros_like(self.p[f"W{d}"]), f"U{d}": np.zeros_like(U), f"b{d}": np.zeros(3 * n)}
            carry = np.zeros_like(into[0])
            for t, before, update, reset, new, own in reversed(keep["steps"][d]):
                carry = carry + into[t]
                d_new = carry * (1 - update) * (1 - new ** 2)
                d_update = carry * (before - new) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                driven = np.concatenate([d_update, d_reset, d_new], 1)
                recurrent = np.concatenate([d_update, d_reset, d_new * reset], 1)
                g[f"W{d}"] += x[t].T @ driven
                g[f"b{d}"] += driven.sum(0)
                g[f"U{d}"] += before.T @ recurrent
                carry = carry * update + recurrent @ U.T
        return g

    def fit(self, x: np.ndarray, real: np.ndarray, wanted: np.ndarray, steps: int = 360,
            batch: int = 256, rate: float = 0.02) -> None:
        """Train with Adam on windows (second axis of ``x``) and their labels."""
        rng, step = np.random.default_rng(3), 0
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        s = {k: np.zeros_like(v) for k, v in self.p.items()}
        while step < steps:
            order = rng.permutation(len(wanted))
            for at in range(0, len(order), batch):
                part, step = order[at:at + batch], step + 1
                for k, g in self.gradients(x[:, part], real[:, part], wanted[part]).items():
                    m[k] = 0.9 * m[k] + 0.1 * g
                    s[k] = 0.99 * s[k] + 0.01 * g * g
                    change = rate * m[k] / (1 - 0.9 ** step) / (np.sqrt(s[k] / (1 - 0.99 ** step)) + 1e-8)
                    self.p[k] = (self.p[k] - change).astype(np.float32)


@dataclass
class ToxicityModel:
    """Unit evidence, network and calibration; without a network, one score for all."""

    evidence: np.ndarray | None
    network: Network | None
    slope: float
    shift: float

    def strongest(self, words: Words, inputs: np.ndarray) -> np.ndarray:
        """The greatest logit among all windows of each text."""
        text, start = window_starts(words.first)
        found = np.concatenate([
            self.network.logits(*_window_inputs(inputs, words.first, text[i:i + _WINDOWS_AT_ONCE],
                                                start[i:i + _WINDOWS_AT_ONCE]))
            for i in range(0, len(text), _WINDOWS_AT_ONCE)])
        return np.maximum.reduceat(found, np.searchsorted(text, np.arange(len(words.first) - 1)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts."""
        if self.network is None or not len(texts):
            return np.full(len(texts), _sigmoid(np.float64(self.shift)))
        words = split_words(texts, plain=True)
        strongest = self.strongest(words, word_inputs(words, self.evidence))
        return _sigmoid(self.slope * strongest.astype(np.float64) + self.shift)


def train_toxicity_model(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Train on whole texts and their labels (True: toxic).

    Evidence for words and character runs is counted on one half of the texts and
    the network trained on the other, both ways round, so that it learns how far
    to trust evidence on texts it has not seen. Each text gives its most suspicious
    window, clean texts a second one at random. A final logistic fit turns a text's
    greatest logit into its score.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.sum() < 4 or (~toxic).sum() < 4:
        return ToxicityModel(None, None, 0.0, float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 1.5))))
    rng, half = np.random.default_rng(1), np.zeros(len(toxic), bool)
    for label in (True, False):
        half[rng.permutation(np.flatnonzero(toxic == label))[::2]] = True
    parts, held = [], []
    for side in (half, ~half):
        learn = pa.array([t for t, s in zip(texts, side) if s], pa.string())
        words = split_words(pa.array([t for t, s in zip(texts, side) if not s], pa.string()), plain=True)
        inputs, label = word_inputs(words, count_evidence(learn, toxic[side])), toxic[~side]
        held.append((words, inputs, label))
        text, start = window_starts(words.first)
        peak = np.concatenate([inputs.max(1), [0]])
        most = np.array([peak[s:min(s + WINDOW, words.first[t + 1])].max(initial=-9) for t, s in zip(text, start)])
        order = np.lexsort((-most, text))
        top = order[np.searchsorted(text[order], np.arange(len(label)))]
        other = rng.permutation(len(text))
        other = other[~label[text[other]]][:len(label)]
        chosen = np.concatenate([top, other])
        x, real = _window_inputs(inputs, words.first, text[chosen], start[chosen])
        # Some windows without words, which are clean.
        blank = len(chosen) // 20 + 8
        parts.append((np.pad(x, ((0, 0), (0, blank), (0, 0))), np.pad(real, ((0, 0), (0, blank))),
                      np.pad(label[text[chosen]].astype(np.float32), (0, blank))))
    network = Network()
    network.fit(np.concatenate([p[0] for p in parts], 1), np.concatenate([p[1] for p in parts], 1),
                np.concatenate([p[2] for p in parts]))
    model = ToxicityModel(None, network, 1.0, 0.0)
    z = np.concatenate([model.strongest(words, inputs) for words, inputs, _ in held]).astype(float)
    y = np.concatenate([label for _, _, label in held]).astype(float)
    a, b = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(a * z + b)
        weight, off = np.maximum(p * (1 - p), 1e-6), p - y
        H = np.array([[(weight * z * z).sum() + 1, (weight * z).sum()], [(weight * z).sum(), weight.sum() + 1e-3]])
        move = np.linalg.solve(H, [(off * z).sum() + (a - 1), off.sum()])
        a, b = a - np.clip(move[0], -0.5, 0.5), b - np.clip(move[1], -1, 1)
    return ToxicityModel(count_evidence(pa.array(texts, pa.string()), toxic), network, float(max(a, 0.05)), float(b))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 6000,
                   most_chars: int = 50_000) -> ToxicityModel:
    """Train on about ``sample_docs`` labelled documents of ``most_chars`` characters at most.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Documents are drawn by a hash of
    their id; only their text is an input.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_docs / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = (docs.select("doc_id", "text").filter(F.length("text") <= most_chars).join(drawn, "doc_id")
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    return train_toxicity_model(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` with a column ``score`` from 0 to 1; higher is likelier toxic.

    Every overlapping window of the whole text is scored, and the highest counts.
    Null and empty texts get the score of a window without words. Repeated rows
    score alike; an existing column ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = arrow_udf(lambda texts: by_parts(lambda part: pa.array(shared.value.score(part), pa.float64()),
                                             texts, part_bytes=1 << 20), returnType="double")
    return docs.withColumn("score", score(F.col("text").cast("string")))

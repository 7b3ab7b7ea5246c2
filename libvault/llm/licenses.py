"""Finding license notices and names in texts by ordered signatures."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from libvault.llm.license_rules import SIGNATURES
from libvault.llm.words import by_parts, split_words
from libvault.session import ship_package

# How surely a signature of each kind means that a license applies, in order of priority.
CONFIDENCE = {"notice": 1.0, "tag": 0.95, "version": 0.9, "name": 0.75, "phrase": 0.75, "hint": 0.3}
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_FOUND = pa.struct([("label", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("n_words", pa.int64())])
_SCAN = "struct<n_words: bigint, score: double, found: array<struct<label: string, kind: string, start: bigint, n_words: bigint>>>"
_TO_SPACE = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


@dataclass
class Signature:
    """A license's label and the expression that tells it, tried where all ``keywords`` occur."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    expression: str

    def __post_init__(self):
        # Words stand between single spaces; the last one is left for the next match.
        self.pattern = re.compile(f" (?:{self.expression})(?= )".encode())


def read_signatures(text: str = SIGNATURES, phrases: dict[str, str] | None = None) -> list[Signature]:
    """Signatures from a table like ``SIGNATURES``, then one for each phrase and its label."""
    out, kind = [], ""
    for line in filter(None, map(str.strip, text.splitlines())):
        if line[0] == "[":
            kind = line.strip("[]")
            continue
        label, keywords, expression = line.split(None, 2)
        out.append(Signature(label, kind, tuple(keywords.split("+")),
                             expression.format(lic="licen[sc]es?", v="(?:version |v ?)?")))
    for phrase, label in (PHRASES if phrases is None else phrases).items():
        out.append(Signature(label, "phrase", tuple(phrase.split()), re.escape(phrase).replace(r"\ ", " ")))
    return out


def resolve(found: np.ndarray, priority: np.ndarray, always: np.ndarray) -> np.ndarray:
    """Which of the detections (start, end, signature) stand, as sorted row numbers.

    A detection goes if another of the same or a higher priority contains it; of equal
    ones the earlier signature stands. Those of ``always`` signatures stay and remove none.
    """
    fixed = always[found[:, 2]]
    rows = np.flatnonzero(~fixed)
    start, end, rule = found[rows].T
    rank = priority[rule]
    order = np.lexsort((rule, rank, -end, start))
    end, rank = end[order], rank[order]
    contained = np.zeros(len(order), bool)
    for level in np.unique(rank):
        # Whatever contains a detection comes before it in this order.
        reach = np.maximum.accumulate(np.where(rank <= level, end, -1))
        contained |= (rank == level) & (np.concatenate([[-1], reach[:-1]]) >= end)
    return np.sort(np.concatenate([rows[order[~contained]], np.flatnonzero(fixed)]))


class LicenseScanner:
    """All signatures with their keyword table, for batches of texts."""

    def __init__(self, signatures: list[Signature]):
        self.signatures = signatures
        kinds = list(CONFIDENCE)
        self.priority = np.array([kinds.index(s.kind) for s in signatures], np.int64)
        self.always = np.array([s.kind == "phrase" for s in signatures], bool)
        keywords = sorted({k for s in signatures for k in s.keywords})
        hashes = split_words(pa.array([" ".join(keywords)]), plain=True).hash
        order = np.argsort(hashes)
        self.hashes, self.keywords = hashes[order], [keywords[i] for i in order]
        self.by_keyword = defaultdict(list)
        for i, s in enumerate(signatures):
            self.by_keyword[s.keywords[0]].append((i, set(s.keywords)))

    def _search(self, text: bytes, present: set[str]) -> list[tuple[str, str, int, int]]:
        found = [(m.start(), m.end(), i) for keyword in present for i, needed in self.by_keyword[keyword]
                 if needed <= present for m in self.signatures[i].pattern.finditer(text)]
        if not found:
            return []
        found = np.array(found, np.int64)
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        found[:, :2] = np.searchsorted(spaces, found[:, :2])
        found = found[resolve(found, self.priority, self.always)]
        return [(self.signatures[i].label, self.signatures[i].kind, start, end - start)
                for start, end, i in found[np.lexsort((found[:, 2], found[:, 0]))].tolist()]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Word count, score and detections of every text."""
        words = split_words(texts, plain=True)
        at = np.minimum(np.searchsorted(self.hashes, words.hash), len(self.hashes) - 1)
        hit = np.flatnonzero(self.hashes[at] == words.hash)
        pairs = np.unique(words.text[hit] * np.int64(len(self.hashes)) + at[hit])
        present: dict[int, set[str]] = defaultdict(set)
        for pair in pairs.tolist():
            present[pair // len(self.hashes)].add(self.keywords[pair % len(self.hashes)])
        n_words = np.diff(words.first)
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, keywords in present.items():
            if any(needed <= keywords for k in keywords for _, needed in self.by_keyword[k]):
                own = words.data[words.start[words.first[row]]:words.end[words.first[row + 1] - 1]].tobytes()
                plain = b" ".join(own.translate(_TO_SPACE).split())
                found[row] = self._search(b" " + plain + b" ", keywords)
        score = [max((CONFIDENCE[kind] for _, kind, _, _ in f), default=0.0) for f in found]
        names = [field.name for field in _FOUND]
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(score, pa.float64()),
             pa.array([[dict(zip(names, d)) for d in f] for f in found], pa.list_(_FOUND))],
            ["n_words", "score", "found"])


def scan_licenses(docs: DataFrame, signatures: list[Signature] | None = None) -> DataFrame:
    """The rows of ``docs`` with a column ``licenses``: ``n_words``, ``score`` and ``found``.

    Words are runs of ASCII letters and digits and of any characters beyond ASCII; case does
    not count. ``found`` lists detections by their first word: ``label``, ``kind``, ``start``
    (a word number from 0) and ``n_words``. ``score`` is the confidence of the surest one, from
    0 (none) to 1 (a notice that grants a license).

    A signature (see :mod:`~libvault.llm.license_rules`) is tried only on texts with all its
    keywords. If a detection lies within another of the same or a higher priority, only
    the outer one is listed. Plain phrases (``PHRASES``) are listed wherever they stand.

    Null and empty texts have no words and no detections; repeated rows are scanned alike;
    an existing column ``licenses`` is replaced. Whole texts are scanned, in parts of two megabytes.
    """
    ship_package(docs.sparkSession)
    signatures = read_signatures() if signatures is None else signatures
    shared = docs.sparkSession.sparkContext.broadcast(signatures)
    scanner: list[LicenseScanner] = []

    def scan(texts: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(LicenseScanner(shared.value))
        return by_parts(scanner[0].scan, texts)

    return docs.withColumn("licenses", arrow_udf(scan, returnType=_SCAN)(F.col("text").cast("string")))

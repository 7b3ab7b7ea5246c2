"""License scans against plain searches."""

import random
import re
import time

import numpy as np

from libvault.llm.licenses import PHRASES, read_signatures, resolve, scan_licenses

# Lines made up for this test.
TEXTS = {
    1: "Licensed under the Apache License, Version 2.0 (the thing).",
    2: "This work is licensed under the GNU General Public License, version 3.",
    3: "Licensed under CC BY-NC 4.0, see below.",
    4: "Released under the MIT License.",
    5: "SPDX-License-Identifier: GPL-2.0-or-later",
    6: "Die Katze sitzt mit dem Hund im Garten; no license is needed to read this.",
    7: None, 8: "", 9: " \n\t ", 10: "mit-license MIT LICENSE\u00e9 mit\nlicense",
    11: "Redistribution and use in source and binary forms, with or without modification, are permitted",
}


def phrase_places(text):
    """(start, label) of every phrase, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def scanned(docs):
    return {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}


def test_labels(make_docs):
    found = scanned(make_docs(list(TEXTS.items())))
    labels = {i: {d.label for d in s.found} for i, s in found.items()}
    assert labels[1] == {"apache-2.0", "apache"} and labels[2] >= {"gpl"} and labels[3] == {"cc-by-nc", "cc-by"}
    assert labels[4] == {"mit"} and labels[5] >= {"gpl-2.0-or-later"} and labels[11] == {"bsd-2-clause"}
    assert labels[6] == labels[7] == labels[8] == labels[9] == set()
    assert found[4].score == found[1].score == 1.0 and found[7].score == 0.0 and found[7].n_words == 0


def test_phrases_equal_a_search_word_by_word(make_docs):
    rng = random.Random(5)
    parts = ["gnu", "General", "public", "license", "Apache", "cc", "by", "MIT", "x", "\u00e9", ", ", "-", " ", "\n"]
    rows = list(TEXTS.items()) + [(100 + i, " ".join(rng.choices(parts, k=200))) for i in range(60)]
    rows += [(200 + i, " ".join(["cc by"] * i)) for i in range(3)]
    for i, scan in scanned(make_docs(rows + rows[:3])).items():
        phrases = sorted((d.start, d.label) for d in scan.found if d.kind == "phrase")
        assert (scan.n_words, phrases) == phrase_places(dict(rows)[i])


def test_contained_detections_go():
    rng = np.random.default_rng(6)
    priority, always = np.array([0, 0, 1, 2, 1]), np.array([False] * 4 + [True])
    for _ in range(200):
        start = rng.integers(0, 12, 15)
        found = np.unique(np.stack([start, start + rng.integers(1, 6, 15), rng.integers(0, 5, 15)], 1), axis=0)
        want = [i for i, (a, b, r) in enumerate(found) if always[r] or not any(
            not always[q] and c <= a and b <= d and priority[q] <= priority[r]
            and (c < a or b < d or priority[q] < priority[r] or q < r)
            for j, (c, d, q) in enumerate(found) if i != j)]
        assert resolve(found, priority, always).tolist() == want


def test_every_signature_has_its_keywords():
    signatures = read_signatures()
    assert len(signatures) > 200
    for s in signatures:
        for keyword in s.keywords:
            assert re.search(rf"(?<![a-z]){keyword}(?![a-z?\\[])", s.expression), s


def test_very_long_texts_take_seconds(make_docs):
    began = time.time()
    found = scanned(make_docs([(1, "the mit license and " * 250_000), (2, "licensed under the apache license " * 100_000),
                               (3, "a" * 5_000_000), (4, "redistribute it and or modify it under the terms " * 50_000)]))
    assert sum(d.kind == "phrase" for d in found[1].found) == 250_000
    assert time.time() - began < 60


def test_empty_table(make_docs):
    assert scan_licenses(make_docs([])).count() == 0

"""Exact round trips of packed token ids."""

import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from libvault.llm.packing import pack_documents
from libvault.llm.token_files import best_fit_decreasing, segments, write_token_matrices
from libvault.llm.tokens import encoder, tokenizer_file

ODD = ["", None, "plain words, and it's 12 o'clock", "tab\t\n\n  spaces   end  ", "<|endoftext|> is text",
       "é日本 ő😀 Straße", "word " * 3000, "a\r\nb\x1cc d", "x" * 5000, "don't,stop.Now (a)b 3x"]


@functools.cache
def plain_tokenizer(special_as_text):
    tokenizer = Tokenizer.from_str(tokenizer_file())
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def expected(text, special_as_text=False):
    tokenizer = plain_tokenizer(special_as_text)
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()


@pytest.mark.parametrize("special_as_text", [False, True])
def test_remembered_pieces_change_no_id(special_as_text):
    rng = random.Random(8)
    parts = ["a", "Word", "'s", "'", "s", " ", "  ", "\n", "\t", ".", ",", "12", "é", "ß", "\u00a0", "\x00", "\x1c", "!?", "-"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)]
    encode = encoder(tokenizer_file(), special_as_text)
    for _ in range(2):
        ids, bounds = encode(pa.array(texts, pa.string()))
        for text, a, b in zip(texts, bounds, bounds[1:]):
            assert ids[a:b].astype("<u4").tobytes() == expected(text, special_as_text)[:-4], text


@pytest.mark.parametrize("block_ids", [2_000_000, 3000])
def test_packing_is_lossless_and_full(make_docs, block_ids):
    rows = list(enumerate(ODD)) + [(100 + i, "same text again " * 20) for i in range(300)]
    out = pack_documents(make_docs(rows).coalesce(1), length=256, block_ids=block_ids).toPandas()
    for i, text in rows:
        mine = out[out.doc_id == i].sort_values("start")
        assert b"".join(mine.ids) == expected(text)
        assert (mine.start == mine.length.cumsum() - mine.length).all()
        assert (mine.doc_tokens == mine.length.sum()).all()
    out = out.sort_values(["sequence_id", "offset"])
    used = out.groupby("sequence_id").length
    assert (out.offset == used.cumsum() - out.length).all()
    assert used.sum().max() <= 256 and (used.sum() < 256).sum() <= 1


def test_tasks_share_no_sequence(make_docs):
    out = pack_documents(make_docs([(i, "some words here " * (i % 90)) for i in range(2000)]).repartition(5), length=256).toPandas()
    used = out.groupby("sequence_id").length.sum()
    assert used.max() == 256 and (used < 256).sum() <= 5 and not out.duplicated(["sequence_id", "offset"]).any()


def test_token_matrices_round_trip(make_docs, scratch):
    rows = list(enumerate(ODD))
    table = write_token_matrices(make_docs(rows), length=128, path=scratch, block_pieces=16)
    assert {len(r.ids) for r in table.collect()} == {4 * 128}
    parts = segments(table).toPandas()
    for i, text in rows:
        assert b"".join(parts[parts.doc_id == i].sort_values("start").ids) == expected(text)


@pytest.mark.parametrize("lengths", [[], [5], [10, 10], [7, 3, 6, 4, 9, 1, 2, 8], [3] * 10 + [4] * 5])
def test_best_fit_matches_plain_search(lengths):
    room, want = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in range(len(room)) if room[r] >= lengths[i]]
        if not fits:
            room.append(10)
            want.append([])
            fits = [len(room) - 1]
        r = min(fits, key=lambda r: room[r])
        room[r] -= lengths[i]
        want[r].append(i)
    rows = best_fit_decreasing(lengths, 10)
    assert sorted(sum(rows, [])) == list(range(len(lengths)))
    assert sorted(sum(lengths[i] for i in r) for r in rows) == sorted(sum(lengths[i] for i in r) for r in want)


def test_empty_tables(make_docs, scratch):
    assert pack_documents(make_docs([])).count() == 0
    assert write_token_matrices(make_docs([]), path=scratch).count() == 0

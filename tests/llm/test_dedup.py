"""Near-duplicates and repeated passages against brute force on small made-up texts."""

import random
from itertools import combinations

import xxhash

from libvault.llm.simhash import keep_one_per_group, near_duplicate_groups
from libvault.llm.substrings import block_of, remove_repeated_passages


def texts(seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["the", "Of", "é", "a b"]
    base = [" ".join(rng.choices(words, k=rng.choice([5, 40, 200]))) for _ in range(30)]
    rows = list(enumerate(base))
    passage = " ".join(rng.choices(words, k=20))
    for i in range(30, 60):
        t = rng.choice(base).split(" ")
        t[rng.randrange(len(t))] = "changed"
        rows.append((i, " ".join(t) + rng.choice(["", "\n" + passage, "\t " + passage + " end"])))
    return rows + [(60, None), (61, ""), (62, " \n\t"), (63, "one two"), (64, "ONE two"), (65, "it " * 3000),
                   (5, base[5]), (None, base[3]), (66, "x" * 9000 + " tail")]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(make_docs):
    rows = texts()
    prints = {fingerprint(t) for _, t in rows}
    group = {p: {p} for p in prints}
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    want = sorted((i if i is not None else -1, f"{fingerprint(t):016x}",
                   min(j for j, u in rows if j is not None and fingerprint(u) in group[fingerprint(t)]))
                  for i, t in rows)
    got = near_duplicate_groups(make_docs(rows)).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.fingerprint, r.component_id) for r in got) == want


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "other words here now"), (None, "a b c d")])
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "None"]


def cut(rows, width=13):
    def order(i):
        return i if i is not None else 1 << 60
    first = {}
    for i, t in rows:
        w = (t or "").encode().split()
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            first[key] = min(first.get(key, 1 << 61), order(i))
    out = []
    for i, t in rows:
        w = (t or "").encode().split()
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < order(i):
                gone |= set(range(k, k + width))
        out.append((str(i), len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def test_repeated_passages_match_brute_force(make_docs):
    rows = texts(2)
    for block_bytes in (1 << 22, 2000):
        got = remove_repeated_passages(make_docs(rows), block_bytes=block_bytes, bucket_words=500).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got) == cut(rows)


def test_documents_without_an_id_are_spread_over_blocks(make_docs):
    docs = make_docs([(i, f"text {k}") for i in (None, 7) for k in range(200)])
    sizes = docs.groupBy("doc_id", block_of("doc_id", "text", 8)).count().collect()
    assert len(sizes) == 16 and max(r["count"] for r in sizes) < 60


def test_empty_tables(make_docs):
    assert near_duplicate_groups(make_docs([])).count() == 0
    assert remove_repeated_passages(make_docs([])).count() == 0
    assert keep_one_per_group(make_docs([])).count() == 0


def test_column_names_with_dots_are_kept(make_docs):
    docs = make_docs([(1, "a b c"), (2, "a b c"), (3, "x y z")]).withColumnRenamed("source", "meta.url")
    kept = keep_one_per_group(docs, shingle_words=3, max_bits=3)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]

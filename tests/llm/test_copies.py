"""Copies, near copies and repeated passages against plain Python over small texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotflow.llm import near_copies, repeated_passages, suffix_arrays
from spotflow.llm.common import read_table, without_ids
from spotflow.llm.exact_copies import copies_with_digests, exact_copies, without_copies
from spotflow.llm.mixing import mixed_documents


def _texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_exact_copies(odd_documents):
    rows = odd_documents.collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row.text or ""].append(row.doc_id)
    want = Counter((row.doc_id, max(g), len(g), row.doc_id == max(g),
                    hashlib.sha256((row.text or "").encode()).hexdigest())
                   for row in rows for g in [groups[row.text or ""]])
    assert Counter(map(tuple, copies_with_digests(odd_documents).collect())) == want


def test_exact_copies_tells_texts_apart_that_start_alike(documents):
    docs = documents([(1, "x" * 600 + "a"), (2, "x" * 600 + "b"), (3, "x" * 600 + "a")])
    assert {tuple(r) for r in exact_copies(docs).collect()} == {
        (1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)}


def test_without_copies_keeps_each_text_once(odd_documents):
    left = without_copies(odd_documents)
    largest = {}
    for row in odd_documents.collect():
        text = row.text or ""
        largest[text] = max(row.doc_id, largest.get(text, row.doc_id))
    assert left.columns == odd_documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(largest.values())


def test_rows_without_an_id(documents):
    docs = documents([(None, "one"), (1, "one"), (None, "two"), (None, "two"), (None, "three"),
                      (2, "four"), (None, "one"), (3, "four")])
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256)
                  for r in copies_with_digests(docs).collect())
    want = [(None, 1, 3, False, "one"), (None, 1, 3, False, "one"), (1, 1, 3, True, "one"),
            (None, None, 2, True, "two"), (None, None, 2, True, "two"),
            (None, None, 1, True, "three"), (2, 3, 2, False, "four"), (3, 3, 2, True, "four")]
    assert got == Counter((*row, hashlib.sha256(text.encode()).hexdigest()) for *row, text in want)
    left = Counter((r.doc_id, r.text) for r in without_copies(docs).collect())
    assert left == Counter([(1, "one"), (None, "two"), (None, "three"), (3, "four")])


def test_near_copies_of_rows_without_an_id(documents):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (None, " ".join([*words, "x"])), (None, "other words"),
            (5, " ".join([*words, "y"])), (None, " ".join([*words, "z"]))]
    assert near_copies.near_copies(documents(rows)).count() == len(rows)


def test_without_ids_keeps_columns_and_other_rows(odd_documents):
    left = without_ids(odd_documents, odd_documents.where("doc_id > 5").select("doc_id"))
    assert left.columns == odd_documents.columns
    assert {r.doc_id for r in left.collect()} == {-14, 1, 2, 3, 4, 5}


def _edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def _brute_classes(texts):
    sets = {}
    for i, text in texts.items():
        words = text.split()
        size = min(5, len(words))
        if words:
            sets[i] = frozenset(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    links, root = Counter(), {i: first.get(sets.get(i), i) for i in texts}
    different = sorted(first.items(), key=lambda x: x[1])
    for n, (one, a) in enumerate(different):
        for other, b in different[:n]:
            if len(one & other) / len(one | other) >= 0.8:
                links[a] += 1
                links[b] += 1
                old, new = sorted((root[a], root[b]))[::-1]
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (root[i], links[first.get(sets.get(i), i)]) for i in texts}


@pytest.mark.parametrize("block_texts", [2000, 20])
def test_near_copies_find_every_link(documents, monkeypatch, block_texts):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block_texts)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(30)]
    rows = [(i, _edited(rng, words, rng.randrange(6))) for i, words in enumerate(base * 5)]
    rows += [(1000 + i, _edited(rng, base[0], rng.randrange(4))) for i in range(90)]
    docs = documents(rows + [(2000, None), (2001, ""), (2002, "short text"), (2003, "short text")])
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copies(docs).collect()}
    want = _brute_classes(_texts(docs))
    assert got.keys() == want.keys()
    found, every = (sum(n for _, n in x.values()) for x in (got, want))
    assert 0.998 * every <= found <= every
    assert {i: c for i, (c, _) in got.items()} == {i: c for i, (c, _) in want.items()}


def test_near_copies_shorten_prefixes_for_recall(documents):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(120)]
    docs = documents([(i, _edited(rng, words, 2)) for i in range(60)])
    want = sum(n for _, n in _brute_classes(_texts(docs)).values())
    got = sum(r.n_links for r in near_copies.near_copies(docs, recall=1.0).collect())
    assert want > 0 and got == want


def test_near_copies_of_odd_texts(odd_documents):
    rows = near_copies.near_copies(odd_documents).collect()
    got = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == odd_documents.count()
    assert [got[i] for i in (1, 2, 3, 4, 5, 7, 8, 9, 12)] == [1, 2, 3, 4, 4, 7, 7, 7, 7]


def _without_repeats(texts, length=400):
    """``texts``: a list, since repeated rows are copies of each other."""
    data = [text.encode() for text in texts]

    def digest(string):
        return hashlib.blake2b(string, digest_size=16).digest()
    seen = Counter(digest(d[i:i + length]) for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=int)
        for i in range(len(d) - length + 1):
            if seen[digest(d[i:i + length])] > 1:
                gone[i:i + length] = 1
        yield (len(d), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()),
               hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest())


@pytest.mark.parametrize("shard_bytes", [2_000_000, 1500])
def test_repeated_passages(documents, odd_documents, shard_bytes):
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdefgh ", k=rng.randrange(300, 900))) for _ in range(6)]
    rows = [(100 + i, "".join(rng.choices("xyz ", k=300)) + rng.choice(passages)
             + "".join(rng.choices("xyz ", k=200)) + rng.choice(passages)) for i in range(40)]
    docs = odd_documents.where("doc_id != 6").unionByName(
        documents(rows + [(200, "a" * 3000), (201, "b" * 401), (202, "c" * 400)]))
    kept = docs.collect()
    want = Counter((row.doc_id, *result) for row, result in
                   zip(kept, _without_repeats([row.text or "" for row in kept])))
    got = repeated_passages.without_repeats(docs, shard_bytes).collect()
    assert set(map(tuple, got)) == set(want)


@pytest.mark.parametrize("shard_bytes", [2_000_000, 5_000])
def test_repeated_passages_of_all_documents(spark, sf001, shard_bytes):
    docs = read_table(spark, sf001, "documents")
    kept = docs.select("doc_id", "text").collect()
    want = {(row.doc_id, *result) for row, result in
            zip(kept, _without_repeats([row.text or "" for row in kept]))}
    got = set(map(tuple, repeated_passages.without_repeats(docs, shard_bytes).collect()))
    assert got == want
    assert sum(row[2] > 0 for row in want) > 100


def test_second_hash_tells_other_strings_apart():
    data = bytes(random.Random(2).choices(range(256), k=3000))
    first, second = (repeated_passages.rolling_hashes(data + data, 400, s) for s in (False, True))
    for hashes in first, second:
        assert (hashes[:2601] == hashes[3000:]).all() and len(np.unique(hashes)) == 3000
    assert not set(first.tolist()) & set(second.tolist())


def test_tables_may_have_columns_of_any_name(documents):
    docs = documents([(1, "one two"), (2, "one two"), (3, "three"), (4, "four")])
    names = ["_id", "_word", "_marks", "_place", "_times", "_time", "_digest", "_repeated", "_marked",
             "_taken_digest", "a.b"]
    odd = docs.withColumns({f"`{name}`" if "." in name else name: F.col("doc_id") for name in names})
    for step in (without_copies, mixed_documents,
                 lambda rows: without_ids(rows, docs.where("doc_id = 4"))):
        found = step(odd)
        assert found.columns == odd.columns
        rows = found.collect()
        assert rows and all(set(row[7:]) == {row.doc_id} for row in rows)


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(150):
        letters = rng.choice([b"a", b"ab", b"abc\0\xff", bytes(range(256))])
        texts = [bytes(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 5))]
        symbols = suffix_arrays.join_texts(texts)
        ends = np.flatnonzero(symbols == 0)
        full = [int(np.searchsorted(ends, i)) if x == 0 else int(x) + len(ends)
                for i, x in enumerate(symbols)]
        want = sorted(range(len(full)), key=lambda i: full[i:])
        order = suffix_arrays.suffix_array(symbols)
        assert order.tolist() == want == suffix_arrays.sort_names(np.array(full)).tolist()
        before, shared = suffix_arrays.common_prefixes(symbols, order)
        for a, b in zip(want, want[1:]):
            alike = next(i for i in range(len(full)) if full[a + i] != full[b + i])
            assert (before[b], shared[b]) == (a, alike)

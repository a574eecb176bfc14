"""Spelling variants, collocations and word tokens against plain Python over small rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spotflow.llm import collocations, spelling_variants, word_pieces


def edits(word, letters):
    """All texts that one added, lost or changed letter makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(counts):
    letters = {letter for word in counts for letter in word}
    near = {word: [w for w in edits(word, letters) if w in counts] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, len(near[word]), counts.get(forms[word])


def test_variants_equal_all_single_edits(documents, odd_documents):
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(120)]
    words += [w * rng.choice([3, 25, 300]) for w in words[:40]]
    long = "".join(rng.choices("abcdefgh", k=64))  # both sides of the length where halves serve
    words += [long, long[:-1], long + "a", "b" + long, long[:30] + "z" + long[31:] + "a"] * 2
    words += [word[:3] + word[4:] for word in words[:60]] * 2
    texts = [(i, " ".join(words[i::9]) + " Ärger, ABCDEFG abcdefg") for i in range(9)]
    docs = documents(texts).unionByName(odd_documents)
    counts = Counter()
    for row in docs.collect():
        counts.update(spelling_variants.WORDS.findall((row.text or "").encode().lower().decode()))
    counts = {word: n for word, n in counts.items() if n >= 2}
    assert counts["abcdefg"] == 18 and any(len(word) > 64 for word in counts)
    got = [tuple(row) for row in spelling_variants.spelling_variants(docs).collect()]
    assert sorted(got, key=str) == sorted(plain_variants(counts), key=str)


def test_variants_of_no_words(documents):
    assert spelling_variants.spelling_variants(documents([(1, None), (2, "short")])).count() == 0


def test_roots_follow_forms_to_the_end(documents):
    steps = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000}
    docs = documents([(i, f"{word} " * n) for i, (word, n) in enumerate(steps.items())])
    rows = spelling_variants.spelling_variants(docs).collect()
    assert {row.root for row in rows} == {"abcdefghij"}


def plain_phrases(docs):
    """Counts of phrases of up to four words, and of all words, by language."""
    found, words = {}, Counter()
    for row in docs.collect():
        counts = found.setdefault(row.lang or "und", Counter())
        text = (row.text or "").encode().lower().decode()
        for sign in ".,;:!?\n\v\f\r":
            text = text.replace(sign, "\n")
        for piece in text.split("\n"):
            piece = [word for word in piece.replace("\t", " ").split(" ") if word]
            words[row.lang or "und"] += len(piece)
            counts.update(tuple(piece[i:i + size]) for size in range(1, 5)
                          for i in range(len(piece) - size + 1))
    return found, words


def plain_collocations(docs):
    found, words = plain_phrases(docs)
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if 100 * a >= 80 * f[p[i:i + size]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k)
                               for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:2000], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


def test_collocations_equal_plain_counts(documents, odd_documents):
    rng = random.Random(3)
    vocabulary = ["new", "York", "city", "of", "the", "Ünion", "a b", "x"]
    signs = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n"]
    texts = [(i, "".join(rng.choice(vocabulary[:2 + i % 7]) + rng.choice(signs)
                         for _ in range(300))) for i in range(20)]
    docs = documents(texts).unionByName(odd_documents)
    docs = docs.selectExpr("CASE WHEN doc_id % 5 > 0 THEN 'en' END AS lang", "text", "word AS f",
                           "'x' AS phrase")
    want = set(plain_collocations(docs))
    assert len(want) > 30 and {row[0] for row in want} == {"en", "und"}
    assert {tuple(row) for row in collocations.collocations(docs).collect()} == want


def test_pairs_by_address_and_by_order():
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 300_000) % 3000 for _ in range(2))
    a, b, n, place = collocations.tally(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(
        zip(left.tolist(), right.tolist()))
    assert (a[place] == left).all() and (b[place] == right).all()


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokens_equal_the_library(odd_documents, definition):
    library = Tokenizer.from_file(definition)
    want = set()
    for row in odd_documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.add((row.doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode())
                  .hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert {tuple(r) for r in word_pieces.word_digests(odd_documents, definition).collect()} == want


def test_word_tokens_of_odd_letters(definition):
    rng = random.Random(4)
    library = Tokenizer.from_file(definition)
    with open(definition, "rb") as file:
        encoder = word_pieces.WordEncoder(file.read())
    parts = ["a", "B", "'s", " ", " ", "\x85", "\x1c", "İ", "Σ", "é", "́", "<|",
             "<|endoftext|>", "漢", "9", "Ⅷ", "!!", ".", ",", "ing", "한"]
    for _ in range(5000):
        text = "".join(rng.choice([*parts, chr(rng.randrange(32, 0xd800)),
                                   chr(rng.randrange(0xe000, 0x20000))])
                       for _ in range(rng.randrange(12)))
        ids = encoder.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_fragments_cut_only_between_tokens(definition):
    with open(definition, "rb") as file:
        encoder = word_pieces.WordEncoder(file.read())
    symbols = encoder.symbols("international") + encoder.symbols("qzxjv") * 9
    fragments = list(encoder.fragments(symbols))
    assert sum(fragments, ()) == tuple(symbols) and len(fragments) > 10
    assert sum(map(encoder.merged, fragments), []) == encoder.merged_by_heap(
        [encoder.ids[symbol] for symbol in symbols])

"""Tokens, fingerprints, page text, archives and mixes against plain Python over small rows."""

import base64
import hashlib
import os
import random
import struct
import time

import pytest
import tiktoken

from spotflow.llm import byte_pairs, main_text, mixing, phrase_fingerprints, web_archive
from spotflow.llm.queries import default_ranks


@pytest.fixture(scope="module")
def library():
    with open(default_ranks(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def test_encoding_equals_the_library(odd_documents, library):
    got = {tuple(r) for r in byte_pairs.encoding_digests(odd_documents, default_ranks()).collect()}
    want = set()
    for row in odd_documents.collect():
        ids = library.encode_ordinary(row.text or "")
        want.add((row.doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids))
                  .hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest()))
    assert got == want


def test_prefixes_extend_and_change(library):
    rng = random.Random(2)
    words = byte_pairs.Vocabulary(library._mergeable_ranks)
    for _ in range(200):
        data = "".join(rng.choices("abcdeinorst éß漢", k=rng.randint(1, 30))).encode()
        cut = rng.randrange(len(data) + 1)
        table = byte_pairs.Prefixes(words, data[:cut])
        table.append(data[cut:])
        assert table.encoding() == words.merged(data)
        table.replace(cut, b"ing the")
        assert table.encoding() == words.merged(data[:cut] + b"ing the")


def test_fingerprints_meet_the_next_document(odd_documents, spark):
    docs = odd_documents.dropDuplicates(["doc_id"])
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in phrase_fingerprints.edited_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        changed = text[:len(text) - third] + following[:third]
        prints = [phrase_fingerprints.fingerprint(t) for t in (text, changed, following)]
        assert tuple(got[doc_id]) == (
            doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), prints[0].hex(),
            prints[1].hex(), phrase_fingerprints.likeness(*prints[:2]),
            phrase_fingerprints.likeness(prints[0], prints[2]))


def test_phrases_are_those_of_a_plain_parser():
    rng = random.Random(7)
    for _ in range(100):
        text = "".join(rng.choices("ab ", k=rng.randrange(200)))
        phrases, phrase = set(), ""
        for letter in text:
            phrase += letter
            if phrase not in phrases:
                phrases.add(phrase)
                phrase = ""
        found = set()
        end = phrase_fingerprints.add_phrases(text, found)
        assert (found, text[end:]) == (phrases, phrase)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href="/">Home</a> My site of news for all the people in the town and beyond it</header>
<nav><ul><li><a href="/a">A</a></li><li>Contact</li></ul></nav>
<div class="cookie-notice">We use cookies to give you the best experience on our site, accept?</div>
<article><h1>A &amp; B</h1><p>The first <b>paragraph</b> of it
 has a line&nbsp;break.<br>And more.<p>Short.<script>var x = "</p>";</script>
<aside>Related: read this too</aside><p>&#8364; 5</p>
<div class="comments"><p>Great article, I liked it a lot and will come back for the next one!</p></div>
</article><form>Subscribe <input> now</form><footer>&copy; site</footer></body></html>"""


def test_main_text(spark):
    schema = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([
        (1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (4, "w", "<p>un<closed", "x"),
        (5, "x", "<main>" + "<div>deep</div>" * 2000, "x")], schema)
    got = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert got[1].text == ("A & B\n\nThe first paragraph of it has a line break. And more.\n\n"
                           "Short.\n\n€ 5")
    assert [got[i].text for i in (2, 3)] == ["", ""]
    assert got[5].text == "\n\n".join(["deep"] * 2000)
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_short_blocks_follow_their_neighbours():
    text = "This is the long text of a page without any article tag, and it is full of words."
    links = '<div><a href="/">' + "Somewhere else on this very site " * 4 + "</a></div>"
    page = f"<body>{links}<div>More</div>{links}<h1>Title</h1><div>{text}</div><div>End</div></body>"
    assert main_text.main_text(page) == f"Title\n\n{text}\n\nEnd"


@pytest.mark.parametrize("text", [
    "Утром над рекой стоял густой туман, и рыбаки долго ждали, пока покажется другой берег.",
    "清晨的河面上笼罩着浓雾，渔民们等了很久，对岸才慢慢露出来。",
    "Regional output climbed sharply; analysts expect exports, wages, prices to follow suit soon."])
def test_long_text_without_listed_stop_words_stays(text):
    links = '<div><a href="/">' + "Somewhere else on this very site " * 4 + "</a></div>"
    assert main_text.main_text(f"<body>{links}<p>{text}</p><p>{text}</p>{links}") == (
        f"{text}\n\n{text}")
    plain = "This is the long text of a page without any article tag, and it is full of words. " * 4
    page = f"<body>{links}<p>{plain}</p><p>{text}</p>{links}<div>{text}</div>{links}"
    assert main_text.main_text(page) == f"{plain.strip()}\n\n{text}"


def test_short_text_alone_on_a_page_stays():
    page = "<body><nav>Home</nav><h1>Closed</h1><p>Back on Monday.</p><footer>Us</footer></body>"
    assert main_text.main_text(page) == "Closed\n\nBack on Monday."


@pytest.mark.parametrize("start, end", [
    ("<form>", "</form>"), ("<div class='page has-sidebar'>", "</div>"),
    ("<form><div id=search-page>", "</div></form>")])
@pytest.mark.parametrize("tag", ["article", "article class='post comments-open'", "main", "div"])
def test_marked_elements_around_the_page_keep_its_text(start, end, tag):
    text = "This is the long text of a page that stands in a form, and it is full of words."
    # The comment is made up for the test.
    other = ("<div class=sidebar><article>Read this too</article></div><section class=comments>"
             "<article>It was a joy to read, and I will be back for the next one.</article></section>")
    page = (f"<body>{start}<nav>Home</nav><{tag}><h1>Title</h1><p>{text}</p><p>{text}</p>"
            f"</{tag.split()[0]}>{other}{end}</body>")
    assert main_text.main_text(page) == f"Title\n\n{text}\n\n{text}"


def test_long_comments_stay_apart():
    text = "This is the text of an article that is shorter than what its readers wrote about it."
    # The comments are made up for the test.
    comments = "<div class=comments>" + "<p>It was a joy to read, and I will be back.</p>" * 9 + "</div>"
    for page in (f"<article><p>{text}</p>{comments}</article>",
                 f"<article><p>{text}</p></article>{comments}"):
        assert main_text.main_text(page) == text


def test_archive_round_trip(spark, fresh_output):
    page = "<p>" + "é" * 60 + "\r\n\r\nWARC/1.1\r\nWARC-Type: fake\r\n</p>"
    rows = [(3, "u3", page), (1, "u1", page), (2, "u\r\n2", page), (4, "u4", "small"),
            (5, "u5", "small"), (6, None, None), (7, "u7", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = web_archive.archive_folder(spark)
    web_archive.write_archive(pages, folder)
    got = {r.page_id: r for r in web_archive.read_records(spark, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = got[page_id]
        assert bytes(row.payload) == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        assert bytes(row.record).startswith(b"WARC/1.1\r\n")
        assert bytes(row.record).endswith(b"\r\n\r\n" + payload + b"\r\n\r\n")
        revisits = page_id in (2, 3)
        assert (row.record_type, row.refers_to) == (("revisit", 1) if revisits
                                                    else ("response", None))
        assert (b"\r\nWARC-Profile: " in bytes(row.record).split(b"\r\n\r\n")[0]) == revisits
    facts = web_archive.read_facts(spark, folder)
    assert sorted(facts.collect()) == sorted(row[:6] for row in got.values())
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def _targets(sizes):
    """Shares by weight, limited one source at a time."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None,
                                                                                      s or "")))}
    left, open_sources, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if 2 * sizes[s] <= level * weights[s]}
        if not full:
            return out | {s: level * weights[s] for s in open_sources}
        out |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    return out


def test_mix_meets_its_targets(documents):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randrange(30)), source) for i, source in
            enumerate(rng.choices(["a", "b", "é", "Z", None], [60, 10, 5, 20, 5], k=3000))]
    docs = documents(rows + [(9000, None, "a"), (9001, "  x", "only"), (9002, "", "none")])
    got = mixing.mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = dict.fromkeys(source.values(), 0), dict.fromkeys(source.values(), 0)
    for r in got:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    want = _targets(sizes)
    assert len(got) == len(source)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 30 for s in want)
    assert sorted(mixing.mix_sources(docs).collect()) == sorted(got)


def test_documents_without_an_id_are_mixed(documents):
    docs = documents([(None, "a b c", "a"), (None, "d e", "a"), (None, "d e", "a"), (1, "f", "a"),
                      (None, "d e", None), (2, "g h i j", None)])
    got = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id or 0, r.size, r.source_size) for r in got) == [
        (0, 2, 6), (0, 3, 8), (0, 4, 8), (1, 1, 8), (2, 4, 6)]
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in got) > 0
    assert any(r.doc_id is None for r in mixed)


def test_empty_tables_and_odd_texts_mix(documents, odd_documents, spark):
    assert mixing.mix_sources(odd_documents).count() == odd_documents.select(
        "doc_id").distinct().count()
    assert os.path.exists(default_ranks())


@pytest.mark.parametrize("odd", ["<a ", '<a "', "<article><div>", "<div class=sidebar>",
                                 "<head><body>", "<!--", "<![", "<![x>", "</b ", "<p>x"])
def test_odd_markup_takes_no_longer_than_text(odd):
    page = "<p>Made up.</p>" + odd * (300_000 // len(odd))
    start = time.process_time()
    assert main_text.main_text(page).startswith("Made up.")
    assert time.process_time() - start < 8  # a second or less; minutes if it grew with the square


def test_letters_are_those_of_the_library(library):
    signs = [*map(chr, range(0x20, 0xD800, 7)), *map(chr, range(0xE000, 0x40000, 7)), "\u0558"]
    encoder = byte_pairs.Encoder(byte_pairs.Vocabulary(library._mergeable_ranks))
    for start in range(0, len(signs), 50):
        text = "".join(f"{sign}'s a{sign}1" for sign in signs[start:start + 50])
        ids = library.encode_ordinary(text)
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    assert encoder.split("\u0558's") == ["\u0558'", "s"]

"""The main text of web pages, by two passes over their blocks.

First pass: blocks inside menus, page heads and feet, sidebars, adverts, notices,
forms and comments are boilerplate, and the other blocks of an article are text. Outside
articles, blocks with many linked characters are boilerplate and long ones with
many stop words are text; the rest stay undecided. Second pass: a short undecided
block takes the label of the nearest decided block of its section, a long one is text
if the decided block before or after it is. Where most long text has few stop words, the
page is in a language without listed ones, and its long blocks are all text.

Names such as "has-sidebar" also mark elements around a whole page, and some pages are one
form. So an article inside such an element starts afresh, and one that holds most of
the page's text sets nothing apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spotflow.llm.common import map_rows

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to a in is that for it was on are with as be by this at from or an have not
der die das und ist ein eine zu von mit den dem des auf für im nicht es sich auch
le la les un une des et est en du de que qui dans pour pas sur au avec par plus
el los las una y es en del que por con para su se no al lo como más
""".split())

#: Elements whose text never shows.
UNSEEN = frozenset("script style head template noscript svg iframe object canvas".split())
#: Elements that hold no article text.
APART = frozenset("nav aside footer button select textarea dialog menu".split())
#: Elements that hold the article.
SECTIONS = frozenset("article main".split())
#: Elements inside a line of text; every other tag ends a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd
label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("""area base br col embed hr img input link meta param source track
wbr""".split())
#: Words of a class, id or role that mark boilerplate.
MARKS = re.compile(r"""(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent
|gdpr|notice|popup|modal|overlay|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead
|comments?|disqus|respond|replies|share|sharing|social|related|recommend\w*|newsletter|subscribe
|signup|login|search|widget|pagination|contentinfo|complementary)(?:$|[\s_-])""", re.I | re.X)

#: A block with this share of its characters in links is boilerplate.
MOST_LINKED = 0.5
#: A block of this many characters is long enough to judge by its stop words.
LONG = 70
#: The share of stop words of running text.
STOP_SHARE = 0.2
WORDS = re.compile(r"[^\W\d_]+")
MARKUP = re.compile(r"<[a-zA-Z/!?]")
#: Signs of Chinese, Japanese and Korean, each of which says about as much as three letters.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")


@dataclass
class Block:
    """Text between two block tags.

    ``section`` is the tag of the article around it, empty for none; ``mark`` numbers the
    innermost marked element or form around the block, ``around`` that around its article.
    """

    text: str
    linked: int
    apart: bool
    section: str
    mark: int
    around: int
    is_text: bool | None = None


@dataclass
class Element:
    """An open element that changes what text means, with what holds inside it."""

    tag: str
    kind: str = ""
    unseen: bool = False
    apart: bool = False
    place: tuple[str, int, int] = ("", 0, 0)  # section, mark and around of its blocks


class _Blocks(HTMLParser):
    """Splits a page into blocks and notes what each stands in.

    Each tag takes the same time however deep it stands, and the end of a page inside a tag
    or comment drops that, as browsers do.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("")]
        self.names: Counter[str] = Counter()  # tags among the open elements
        self.marks = [(0, False)]  # the marked element around each, and if it is in an article
        self.parts: list[str] = []
        self.linked, self.in_link = 0, 0

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # "<![" opens a comment that ends at the next ">"

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.in_link = 1
        if tag in VOID:
            return
        names = {k: v for k, v in attrs if v and k in ("class", "id", "role")}
        marked = any(map(MARKS.search, names.values()))
        if marked and tag in SECTIONS:  # later names tell its state, as in "post comments-open"
            first = (names.get("class") or names.get("id") or names["role"]).split()[:1]
            marked = any(map(MARKS.search, first))
        section, mark, around = self.open[-1].place
        if tag == "body":
            self.shut("head")
        elif tag in UNSEEN:
            self.enter(tag, "unseen", unseen=True)
        elif tag in SECTIONS and not marked:
            is_inner = section and (section, tag) != ("main", "article")
            self.enter(tag, "section", place=(section, mark, around) if is_inner
                       else (tag, mark, mark))
        elif tag in APART or tag == "header" and not section:
            self.enter(tag, "apart", apart=True)
        elif tag == "form" or marked:
            self.end_block()
            self.enter(tag, "marked", place=(section, len(self.marks), around))
            self.marks.append((mark, bool(section)))
        elif self.names[tag]:
            self.enter(tag, "")  # so that its end closes itself, not the one outside

    def enter(self, tag: str, kind: str, **changes) -> None:
        self.names[tag] += 1
        self.open.append(replace(self.open[-1], tag=tag, kind=kind, **changes))

    def shut(self, tag: str) -> None:
        """Close the innermost element of this tag, if there is one, and all inside it."""
        while self.names[tag]:
            closed = self.open.pop()
            self.names[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = 0
        if tag not in INLINE or self.names[tag]:
            self.end_block()
        self.shut(tag)

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            around = self.open[-1]
            self.blocks.append(Block(text, self.linked, around.apart, *around.place))
        self.parts, self.linked = [], 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, not yet labelled."""
    parser = _Blocks()
    parser.feed(html)
    unfinished = MARKUP.search(parser.rawdata)
    if unfinished:
        parser.rawdata = parser.rawdata[:unfinished.start()]
    parser.close()
    parser.end_block()
    _set_apart(parser.blocks, parser.marks)
    return parser.blocks


def _set_apart(blocks: list[Block], marks: list[tuple[int, bool]]) -> None:
    """Set apart the blocks in marked elements, but not for those around the page's own text.

    Of several articles, those inside the fewest marked elements start afresh, unless there is
    more text outside all of them; the others are comments or links to further pages. An element with most of the page's text still
    is apart when the article stands outside it, as long comments do, or when it holds
    less than a long block beside other text.
    """
    if len(marks) == 1:
        return
    depth, apart = [0] * len(marks), [0] * len(marks)
    for mark, (above, _) in enumerate(marks[1:], 1):
        depth[mark] = depth[above] + 1

    def inside(counted, size):
        sums = [0] * len(marks)
        for block in counted:
            sums[block.mark] += size(block)
        for mark in range(len(marks) - 1, 0, -1):
            sums[marks[mark][0]] += sums[mark]
        return sums

    rest = [b for b in blocks if not b.apart]
    own = [b for b in rest if b.section and b.mark == b.around]
    fewest = min((depth[b.around] for b in list(filter(_is_long, own)) or own), default=0)
    own = [b for b in own if depth[b.around] == fewest]
    text = inside(rest, _unlinked)
    short, long = (inside(own, lambda b, n=n: _is_long(b) == n) for n in (False, True))
    for mark, (above, in_article) in enumerate(marks[1:], 1):
        outside = long[0] - long[mark] + (0 if in_article else short[0] - short[mark])
        is_most = 2 * text[mark] > text[0] and (text[mark] >= LONG or text[mark] == text[0])
        apart[mark] = apart[above] + (outside > 0 or not is_most)
    beside = sum(_unlinked(b) for b in rest if not b.section and not apart[b.mark])
    is_main = sum(map(_unlinked, own)) >= beside
    for block in rest:
        afresh = is_main and block.section and depth[block.around] == fewest
        block.apart = apart[block.mark] > (apart[block.around] if afresh else 0)


def label_blocks(blocks: list[Block]) -> None:
    """Set ``is_text`` of every block, by the two passes."""
    for block in blocks:
        block.is_text = _decided(block)
    unclear = [b for b in blocks if b.is_text is None and not b.section and _is_long(b)]
    if sum(len(b.text) for b in unclear) > sum(len(b.text) for b in blocks if b.is_text):
        for block in unclear:
            block.is_text = True
    decided = [i for i, block in enumerate(blocks) if block.is_text is not None]
    labels = {}
    for step in (1, -1):  # the nearest decided block before and after, in one walk each
        near: dict[str, int] = {}
        order = range(len(blocks)) if step == 1 else range(len(blocks) - 1, -1, -1)
        for i in order:
            block = blocks[i]
            if block.apart:
                continue
            if block.is_text is not None:
                near[block.section] = i
            elif block.section in near:
                labels.setdefault(i, []).append((abs(near[block.section] - i), step,
                                                 near[block.section]))
    only_short = not any(b.section or b.is_text is not None for b in blocks if not b.apart)
    found = {}
    for i, block in enumerate(blocks):
        if block.is_text is not None:
            continue
        if not block.section and _is_long(block):
            found[i] = any(blocks[at].is_text for *_, at in labels.get(i, ()))
        elif i in labels:
            found[i] = blocks[min(labels[i])[2]].is_text
        else:
            # Nothing in its section is decided: an article's blocks are text, and so is all
            # that a page without one has to say; others take the nearest label of the page.
            at = bisect_left(decided, i)
            found[i] = bool(block.section) or only_short or blocks[min(
                decided[max(0, at - 1):at + 1], key=lambda x: abs(x - i))].is_text
    for i, is_text in found.items():
        blocks[i].is_text = is_text


def _unlinked(block: Block) -> int:
    return max(0, len(block.text) - block.linked)


def _is_long(block: Block) -> bool:
    text = block.text
    return len(text) >= LONG or (
        not text.isascii() and len(text) + 2 * len(DENSE.findall(text)) >= LONG)


def _decided(block: Block) -> bool | None:
    if block.apart:
        return False
    if block.linked > MOST_LINKED * len(block.text) and not block.section:
        return False
    if not _is_long(block):
        return None
    if block.section:
        return True
    words = WORDS.findall(block.text.lower())
    return sum(word in STOP_WORDS for word in words) >= STOP_SHARE * max(1, len(words)) or None


def main_text(html: str | None) -> str:
    """The text blocks of a page, one empty line between them; empty if there are none."""
    blocks = page_blocks(html or "")
    label_blocks(blocks)
    return "\n\n".join(block.text for block in blocks if block.is_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Reads each whole ``html``; a null html gives an empty text. Broken markup is
    read as browsers do, never refused. Other columns are ignored.
    """
    schema = StructType([StructField("page_id", LongType()), StructField("url", StringType()),
                         StructField("text", StringType()), StructField("n_chars", LongType())])
    return map_rows(pages.select("page_id", "url", "html"), schema, _extract)


def _extract():
    def extract(page_id, url, html):
        text = main_text(html)
        return page_id, url, text, len(text)
    return extract

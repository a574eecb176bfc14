"""BPE with word ends, encoded fragment by fragment between certain cuts.

Merging only ever joins neighbours into tokens of the vocabulary. Two
neighbouring symbols (a byte, or a word's last byte) that stand side by side in
no token can therefore never end up in one, whatever surrounds them: between
them lies a certain cut. Word ends are such cuts too, as no token continues
after one. The fragments between cuts are encoded by themselves and joined.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)
from tokenizers import Tokenizer

from spotflow.llm.byte_pairs import load_ranks
from spotflow.llm.common import map_rows

#: Runs of text and fragments that a Python worker remembers, each up to so many characters;
#: a memory starts anew when it is full.
REMEMBERED, LONGEST = 400_000, 64
#: Text between ASCII white space, or small letters before a full stop, comma or semicolon:
#: no normalisation, word or token reaches across these places.
RUNS = re.compile(r"[a-z]+(?=[ \t-\r.,;])|[^ \t-\r]+")


class WordEncoder(dict):
    """Encodes and decodes as the tokenizer of a definition file does, without added tokens.

    The file's own rules normalise a text and find its words; its special tokens are
    recognised in the text. Cutting and merging are done here.
    """

    def __init__(self, definition: bytes):
        super().__init__()  # the ids of known runs of text
        rules, model = Tokenizer.from_str(definition.decode()), json.loads(definition)["model"]
        self.normalize = rules.normalizer.normalize_str
        self.words = rules.pre_tokenizer.pre_tokenize_str
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in rules.get_vocab().items()}
        self.special = {token.content: i for i, token in rules.get_added_tokens_decoder().items()}
        names = sorted(self.special, key=len, reverse=True)
        self.find_special = re.compile(f"({'|'.join(map(re.escape, names))})").split
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.inside = {pair for token in self.ids for pair in self.neighbours(token)}
        self.known: dict[tuple[str, ...], list[int]] = {}
        #: Whether the file's rules leave small letters as they are, in one word.
        self.keeps_letters = [w for w, _ in self.words(self.normalize(ascii_lowercase))] == [
            ascii_lowercase]

    def symbols(self, word: str) -> list[str]:
        """A word's bytes, the last one marked as its end."""
        return [*word[:-1], word[-1] + self.end]

    def neighbours(self, token: str) -> Iterator[tuple[str, str]]:
        """Symbols that stand side by side in a token."""
        body = token.removesuffix(self.end)
        symbols = self.symbols(body) if body and body != token else list(token)
        return zip(symbols, symbols[1:])

    def fragments(self, symbols: list[str]) -> Iterator[tuple[str, ...]]:
        """The symbols, cut wherever two neighbours stand together in no token."""
        start = 0
        for at, pair in enumerate(zip(symbols, symbols[1:]), 1):
            if pair not in self.inside:
                yield tuple(symbols[start:at])
                start = at
        if symbols:
            yield tuple(symbols[start:])

    def merged(self, fragment: tuple[str, ...]) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        ids = [self.ids[symbol] for symbol in fragment]
        if len(ids) > LONGEST:
            return self.merged_by_heap(ids)
        merges, never = self.merges, (len(self.merges), -1)
        joins = [merges.get(pair, never) for pair in zip(ids, ids[1:])]
        while joins and (best := min(joins)) is not never:
            at = joins.index(best)
            ids[at:at + 2] = [best[1]]
            del joins[at]
            if at:
                joins[at - 1] = merges.get((ids[at - 1], ids[at]), never)
            if at < len(joins):
                joins[at] = merges.get((ids[at], ids[at + 1]), never)
        return ids

    def merged_by_heap(self, ids: list[int | None]) -> list[int]:
        """The same for long fragments, where looking through all neighbours takes too long."""
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        waiting = [(self.merges[pair][0], at, pair) for at, pair in enumerate(zip(ids, ids[1:]))
                   if pair in self.merges]
        heapify(waiting)
        while waiting:
            _, at, pair = heappop(waiting)
            right = after[at]
            if right >= len(ids) or (ids[at], ids[right]) != pair:
                continue  # one of the two has been joined to something else since
            ids[at], ids[right], after[at] = self.merges[pair][1], None, after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            for left, other in ((before[at], at), (at, after[at])):
                if left >= 0 and other < len(ids) and (ids[left], ids[other]) in self.merges:
                    pair = ids[left], ids[other]
                    heappush(waiting, (self.merges[pair][0], left, pair))
        return [i for i in ids if i is not None]

    def __missing__(self, run: str) -> list[int]:
        """The ids of text without white space."""
        out: list[int] = []
        for part in [run] if run.isalpha() else self.find_special(run):
            if part in self.special:
                out.append(self.special[part])
                continue
            if self.keeps_letters and part.isascii() and part.isalpha() and part.islower():
                symbols = self.symbols(part)
            else:
                symbols = [symbol for word, _ in self.words(self.normalize(part))
                           for symbol in self.symbols(word)]
            for fragment in self.fragments(symbols):
                ids = self.known.get(fragment)
                if ids is None:
                    ids = self.merged(fragment)
                    _remember(self.known, fragment, ids)
                out += ids
        _remember(self, run, out)
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return list(chain.from_iterable(map(self.__getitem__, RUNS.findall(text))))

    def decode(self, ids: list[int]) -> str:
        """The tokens that the ids stand for, joined by spaces; special tokens are kept."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _remember(memory: dict, key, value) -> None:
    if len(key) <= LONGEST:
        if len(memory) >= REMEMBERED:
            memory.clear()
        memory[key] = value


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> WordEncoder:
    """One encoder a Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition)


def encode_words(docs: DataFrame, definition_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: every whole text as token ids; null counts as empty."""
    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids", ArrayType(IntegerType()))])
    return map_rows(docs.select("doc_id", "text"), schema,
                    partial(_encoding, load_ranks(docs, definition_path)))


def _encoding(definition):
    encoder = _encoder(definition.value)

    def encoding(doc_id, text):
        ids = encoder.encode(text or "")
        return doc_id, len(ids), ids
    return encoding


def word_digests(docs: DataFrame, definition_path: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and report digests of both.

    Columns: ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by spaces) and
    ``decoded_sha256``. A null text counts as empty: no tokens. One row per row of
    ``docs``, also for a null or repeated id; other columns are ignored.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids_sha256", StringType()),
                         StructField("decoded_sha256", StringType())])
    return map_rows(docs.select("doc_id", "text"), schema,
                    partial(_digests, load_ranks(docs, definition_path)))


def _digests(definition):
    encoder = _encoder(definition.value)

    def digests(doc_id, text):
        ids = encoder.encode(text or "")
        return (doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
    return digests

"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece exactly one token can end its encoding. The table
of these last tokens is filled from left to right: a token may end a prefix
if the encoding of what is before it ends in a token that the merge rules
would keep apart from it. Walking back from the end gives the encoding. The
table of a prefix never changes when bytes follow, so a piece can be extended,
or cut and extended after an edit, without encoding its start again.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from functools import lru_cache, partial
from itertools import accumulate, chain, islice

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from spotflow.llm.common import map_rows

#: How texts are split before encoding: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Pieces and token pairs that a Python worker remembers, some 120 MB together. When they are
#: full, the later half of the pieces goes, or all pairs.
PIECES, PAIRS = 450_000, 300_000


class Vocabulary:
    """Token bytes by rank; a lower rank merges earlier."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: The lengths of tokens that end in three given bytes, longest first.
        self.lengths: dict[bytes, list[int]] = {}
        for token in sorted(filter(lambda token: len(token) > 2, ranks), key=len, reverse=True):
            known = self.lengths.setdefault(token[-3:], [])
            if not known or known[-1] != len(token):
                known.append(len(token))
        for known in self.lengths.values():
            known += [2, 1]
        self._apart: dict[int, bool] = {}
        self._halves: dict[int, list[int]] = {}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merged(self, data: bytes, least: int = 1) -> list[int]:
        """Merge the lowest-ranked neighbours until none or ``least`` are left; for short strings."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(a + b, 1 << 32), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 32:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def halves(self, token: int) -> list[int]:
        """The two tokens that merge into a token last; itself if it is one byte.

        More than two if merging its bytes does not give the token.
        """
        known = self._halves.get(token)
        if known is None:
            known = self._halves[token] = self.merged(self.tokens[token], 2)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what their joined bytes encode to."""
        pair = left << 32 | right
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) >= PAIRS:
                self._apart.clear()
            known = self._apart[pair] = self._never_met(left, right)
        return known

    def _never_met(self, left: int, right: int) -> bool:
        """Undo merges beside the border of two tokens, the latest first.

        Two tokens that were neighbours there have merged if that came before the merges that
        they went into instead. Of equal ranks, the merge further left comes first.
        """
        ends, ranks, tokens = (left, right), self.ranks, self.tokens
        left_into = right_into = 1 << 32
        while True:
            joined = ranks.get(tokens[left] + tokens[right])
            if joined is not None and joined < left_into and joined <= right_into:
                return False
            left_byte, right_byte = len(tokens[left]) == 1, len(tokens[right]) == 1
            if left_byte and right_byte:
                return True
            if right_byte or not left_byte and left > right:
                left_into, left = left, self.halves(left)[-1]
                in_order = left < left_into or len(tokens[left]) == 1
            else:
                right_into, right = right, self.halves(right)[0]
                in_order = right < right_into or len(tokens[right]) == 1
            if not in_order:  # ranks do not tell which merge came first
                return self.merged(tokens[ends[0]] + tokens[ends[1]]) == list(ends)


class Prefixes:
    """The last token of every prefix of a growing byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        words, last = self.vocabulary, self.last
        ranks, lengths = words.ranks, words.lengths
        self.data = data = self.data + more
        for end in range(len(last), len(data) + 1):
            for length in lengths.get(data[max(0, end - 3):end], (2, 1)):
                start = end - length
                if start < 0:
                    continue
                token = ranks.get(data[start:end])
                if token is not None and len(words.halves(token)) <= 2 and (
                        start == 0 or words.stay_apart(last[start], token)):
                    last.append(token)
                    break

    def replace(self, start: int, more: bytes) -> None:
        """Put ``more`` in place of everything from ``start`` on."""
        self.data = self.data[:start]
        del self.last[start + 1:]
        self.append(more)

    def encoding(self) -> list[int]:
        """The tokens of the whole string."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return out[::-1]


@lru_cache(maxsize=1)
def newer_signs() -> frozenset[str]:
    """Letters and numbers that came into Unicode after the library whose tokens these are.

    It splits them off like other signs, so splitting must not take them for letters.
    """
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    kinds = r"[\p{L}\p{N}]"
    library = tiktoken.Encoding("bytes", pat_str=kinds, special_tokens={},
                                mergeable_ranks={bytes([byte]): byte for byte in range(256)})
    known = set(bytes(library.encode_ordinary(every)).decode())
    return frozenset(regex.findall(kinds, every)) - known


class Encoder(dict):
    """Ids of a piece of text as little-endian 32-bit integers, remembered by piece."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.vocabulary, self.pieces = vocabulary, regex.compile(pattern).findall
        self.newer = newer_signs()
        #: Finds text that may hold one; most texts in Latin letters end here.
        first = min(self.newer, default="\U0010ffff")
        self.may_be_newer = re.compile(f"[{first}-\U0010ffff]").search

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else Prefixes(self.vocabulary, data).encoding()
        if len(self) >= PIECES:  # frequent pieces came early
            for later in list(islice(self, PIECES // 2, None)):
                del self[later]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def split(self, text: str) -> list[str]:
        """The pieces of a text, as the library would cut it."""
        if text.isascii() or not self.may_be_newer(text) or self.newer.isdisjoint(text):
            return self.pieces(text)
        others = dict.fromkeys(map(ord, self.newer.intersection(text)), "\ue000")
        ends = list(accumulate(map(len, self.pieces(text.translate(others)))))
        return [text[start:end] for start, end in zip([0, *ends], ends)]

    def encode(self, text: str) -> bytes:
        """Each piece encoded by itself, without special tokens."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__,
                            struct.unpack(f"<{len(ids) // 4}I", ids)))


@lru_cache(maxsize=1)
def _encoder(lines: bytes) -> Encoder:
    """One encoder a Python worker, so that later tasks know the pieces of earlier ones."""
    return Encoder(Vocabulary.parse(lines))


def load_ranks(docs: DataFrame, path: str):
    """A rank file (about a megabyte) for all executors, which then need no copy of their own."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: every whole text as token ids; null counts as empty.

    The ids are decoded again, and a text that does not come back unchanged stops the job.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids", ArrayType(IntegerType()))])
    return map_rows(docs.select("doc_id", "text"), schema,
                    partial(_encoding, load_ranks(docs, ranks_path)))


def _encoding(ranks):
    encoder = _encoder(ranks.value)

    def encoding(doc_id, text):
        ids = encoder.encode(text or "")
        if encoder.decode(ids) != (text or "").encode():
            raise ValueError(f"the tokens of document {doc_id} do not give its text")
        return doc_id, len(ids) // 4, np.frombuffer(ids, "<i4")
    return encoding


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and report digests of both.

    Columns: ``doc_id, n_tokens, ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256``. A null text counts as empty: no
    tokens. One row per row of ``docs``; other columns are ignored.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids_sha256", StringType()),
                         StructField("decoded_sha256", StringType())])
    return map_rows(docs.select("doc_id", "text"), schema,
                    partial(_digests, load_ranks(docs, ranks_path)))


def _digests(ranks):
    encoder = _encoder(ranks.value)

    def digests(doc_id, text):
        ids = encoder.encode(text or "")
        return (doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(encoder.decode(ids)).hexdigest())
    return digests

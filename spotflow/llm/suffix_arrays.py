"""Suffix arrays of small text collections by induced sorting, and their common prefixes.

A suffix is smaller or larger than the one after it. The leftmost of each run of smaller
ones start substrings, whose order is found first: by inducing it from their first bytes,
naming equal ones alike, and sorting the much shorter string of names. Their order then induces
that of all suffixes in two passes over the first bytes. Each step here handles all suffixes
with one first byte at once.

Texts of a collection end in separators that equal nothing, so no match crosses them.
"""

from __future__ import annotations

import numpy as np

#: Runs of one byte beyond this are sorted by names alone, as inducing goes through them in steps.
LONG_RUN = 2000


def join_texts(texts: list[bytes]) -> np.ndarray:
    """Symbols of all texts: a byte plus one, and 0 after each text."""
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + 1
    data[np.cumsum([len(text) + 1 for text in texts]) - 1] = 0
    return data


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes start, in order; among separators the first is the smallest."""
    n = len(symbols)
    changes = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
    if np.diff(changes, prepend=0, append=n).max() > LONG_RUN:
        ends = symbols == 0
        return sort_names(np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64)
                                   + ends.sum()))
    # Each run of equal symbols is smaller or larger as the symbol after it says.
    run_is_smaller = np.append(symbols[changes] > symbols[changes - 1], True)
    smaller = np.repeat(run_is_smaller, np.diff(changes, prepend=0, append=n))
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    rough = leftmost[np.argsort(symbols[leftmost], kind="stable")]
    induced = _induce(symbols, smaller, rough)
    is_leftmost = np.zeros(n, dtype=bool)
    is_leftmost[leftmost] = True
    by_substring = induced[is_leftmost[induced]]
    names = _names(symbols, leftmost, by_substring)
    return _induce(symbols, smaller, leftmost[sort_names(names)])


def sort_names(names: np.ndarray) -> np.ndarray:
    """The suffix order of a string of names, by names of ever longer substrings."""
    n, span = len(names), 1
    names = names.astype(np.int64)
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:-span] = names[span:] + 1
        pairs = names * (max(n, int(names.max(initial=0)) + 1) + 1) + following
        order = np.argsort(pairs)
        found = pairs[order]
        ranks = np.concatenate([[0], np.cumsum(found[1:] != found[:-1])])
        if ranks[-1] == n - 1 or span >= n:
            return order
        names = np.empty(n, dtype=np.int64)
        names[order] = ranks
        span *= 2


def _names(symbols: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """A name for each leftmost-smaller substring, in text order; equal ones share it."""
    lengths = np.zeros(len(symbols), dtype=np.int32)
    lengths[leftmost[:-1]] = np.diff(leftmost)
    one, other = ordered[:-1], ordered[1:]
    is_new = np.ones(len(ordered), dtype=bool)
    pairs = np.flatnonzero(lengths[one] == lengths[other])
    step = 0
    while len(pairs):
        left = symbols[one[pairs] + step]
        pairs = pairs[(left == symbols[other[pairs] + step]) & (left > 0)]
        is_over = lengths[one[pairs]] == step
        is_new[pairs[is_over] + 1] = False
        pairs, step = pairs[~is_over], step + 1
    names = np.empty(len(symbols), dtype=np.int32)
    names[ordered] = np.cumsum(is_new) - 1
    return names[leftmost]


def _induce(symbols: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the order of the leftmost-smaller ones."""
    out = np.empty(len(symbols), dtype=np.int32)
    starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=257))])
    present = np.flatnonzero(np.diff(starts))
    groups = np.searchsorted(symbols[leftmost], np.arange(258))
    heads, tails = starts[:-1].copy(), starts[1:].copy()

    def place(found: np.ndarray, is_smaller: bool) -> None:
        """Put the suffixes one before ``found`` next in the group of their first symbol."""
        found = found[found > 0] - 1
        found = found[smaller[found] == is_smaller]
        first = symbols[found]
        order = np.argsort(first, kind="stable")
        found, first = found[order], first[order]
        counts = np.bincount(first, minlength=257)
        within = np.arange(len(found)) - (np.cumsum(counts) - counts)[first]
        if is_smaller:
            out[tails[first] - 1 - within] = found
            tails[:] -= counts
        else:
            out[heads[first] + within] = found
            heads[:] += counts

    for symbol in present:
        done = starts[symbol]
        while done < heads[symbol]:
            wave, done = out[done:heads[symbol]], heads[symbol]
            place(wave, False)
        place(leftmost[groups[symbol]:groups[symbol + 1]], False)
    for symbol in present[:0:-1]:
        done = starts[symbol + 1]
        while done > tails[symbol]:
            wave, done = out[tails[symbol]:done][::-1], tails[symbol]
            place(wave, True)
        place(out[starts[symbol]:heads[symbol]][::-1], True)
    out[:starts[1]] = np.flatnonzero(symbols == 0)
    return out


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order, the one sorted before it and the length they share.

    When the symbols before both are equal, the length is one less than that of the suffix
    before; only the others are compared, eight bytes at a time.
    """
    n = len(symbols)
    before = np.full(n, n - 1, dtype=np.int32)
    before[order[1:]] = order[:-1]
    previous = np.concatenate([[0], symbols[:-1]])
    compared = np.flatnonzero((previous == 0) | (previous != previous[before]))
    ends = np.flatnonzero(symbols == 0)
    one, other = compared, before[compared].astype(np.int64)
    most = np.minimum(ends[np.searchsorted(ends, one)] - one,
                      ends[np.searchsorted(ends, other)] - other)
    data = np.append((symbols - 1).astype(np.uint8), np.zeros(8, dtype=np.uint8))
    eights = np.ndarray((n,), "<u8", data, strides=(1,))
    shared = np.zeros(len(compared), dtype=np.int64)
    open_pairs = np.flatnonzero(most > 0)
    while len(open_pairs):
        at = shared[open_pairs]
        unlike = eights[one[open_pairs] + at] ^ eights[other[open_pairs] + at]
        lowest = (unlike & (~unlike + np.uint64(1))).astype(np.float64)
        alike = np.where(unlike == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        shared[open_pairs] = np.minimum(at + alike, most[open_pairs])
        open_pairs = open_pairs[(unlike == 0) & (at + 8 < most[open_pairs])]
    nearest = np.zeros(n, dtype=np.int64)
    nearest[compared] = np.arange(len(compared))
    nearest = np.maximum.accumulate(nearest)
    return before, shared[nearest] - (np.arange(n) - compared[nearest])


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, where strings of ``length`` bytes start that start elsewhere in ``texts`` too."""
    symbols = join_texts(texts)
    before, shared = common_prefixes(symbols, suffix_array(symbols))
    long = np.flatnonzero(shared >= length)
    repeated = np.zeros(len(symbols), dtype=bool)
    repeated[long] = True
    repeated[before[long]] = True
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(starts, starts[1:])]

"""Word and shingle hashes of whole texts, computed on Arrow buffers.

A word is a run of characters other than the ASCII white space, with A-Z
lower-cased.  White space and A-Z are single bytes in UTF-8, so words are found
and hashed on the raw bytes, a few megabytes at a time, without building Python
strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> _U64(30))
    h = h * _U64(0xBF58476D1CE4E5B9)
    h ^= h >> _U64(27)
    h *= _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _U64(_BASE))[_LOWER]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(n, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _hash_block(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of adjoining texts."""
    space = _IS_SPACE[data]
    fresh = np.empty(len(data) + 1, dtype=bool)
    fresh[0] = fresh[-1] = True
    fresh[1:-1] = space[:-1]
    fresh[text_starts[text_starts < len(data)]] = True
    starts = np.flatnonzero(fresh[:-1] & ~space)
    last = np.empty(len(data), dtype=bool)
    last[:-1] = space[1:]
    last[-1] = True
    inner = text_starts[(text_starts > 0) & (text_starts <= len(data))]
    last[inner - 1] = True
    ends = np.flatnonzero(last & ~space) + 1
    up, down = _power_tables(max(len(data), BLOCK_BYTES + 1))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _cut_points(data: np.ndarray) -> list[int]:
    """Ends of the pieces of one long text; no piece ends inside a word."""
    cuts, at = [], 0
    while len(data) - at > BLOCK_BYTES:
        end = at + BLOCK_BYTES
        back = np.flatnonzero(_IS_SPACE[data[at:end]])
        if len(back):
            end = at + int(back[-1]) + 1
        else:
            while end < len(data) and not _IS_SPACE[data[end]]:
                end += 1
        cuts.append(end)
        at = end
    return [*cuts, len(data)]


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the ``rows + 1`` offsets in them."""
    width = np.int32
    if not pa.types.is_string(texts.type):
        texts, width = texts.cast(pa.large_string()), np.int64
    _, offsets, values = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)), offsets


def byte_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A text column in blocks of a few megabytes.

    Yields ``(first row, row after the last, bytes, first byte of each row and
    the end)``.  A longer text comes alone, in several blocks cut between words.
    """
    values, offsets = _text_bytes(texts)
    rows, first = len(texts), 0
    while first < rows:
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        stop = min(stop, rows)
        data = values[offsets[first] : offsets[stop]]
        if stop == first + 1 and len(data) > BLOCK_BYTES:
            at = 0
            for end in _cut_points(data):
                yield first, stop, data[at:end], np.array([0, end - at])
                at = end
        else:
            yield first, stop, data, offsets[first : stop + 1] - offsets[first]
        first = stop


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a text column, in blocks of rows.

    Yields ``(first row, row after the last, word hashes, row of each word)``
    with rows counted from the block's first.  Null texts have no words.
    """
    held: list[np.ndarray] = []
    at = (0, 0)
    for first, stop, data, begins in byte_blocks(texts):
        if held and at != (first, stop):
            yield *at, np.concatenate(held), np.zeros(sum(map(len, held)), np.int64)
            held = []
        at = (first, stop)
        hashes, starts = _hash_block(data, begins) if len(data) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        if stop == first + 1:
            held.append(hashes)
        else:
            yield first, stop, hashes, np.searchsorted(begins, starts, "right") - 1
    if held:
        yield *at, np.concatenate(held), np.zeros(sum(map(len, held)), np.int64)


def ngrams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every run of ``n`` words that stays in one text."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= _U64(_BASE)
        out += hashes[k : k + size]
    whole = np.flatnonzero(owner[:size] == owner[n - 1 :])
    return mix(out[whole]), whole


def shingle_sets(hashes: np.ndarray, owner: np.ndarray, rows: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of each text, sorted within the text.

    Returns the hashes and ``rows + 1`` offsets.  A text with 1 to ``n - 1``
    words has its whole word sequence as its only shingle.
    """
    grams, at = ngrams(hashes, owner, n)
    gram_owner = owner[at]
    words = np.bincount(owner, minlength=rows)
    short = np.flatnonzero((words > 0) & (words < n))
    if len(short):
        first = np.concatenate(([0], np.cumsum(words)))[short]
        value = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            more = words[short] > k
            value[more] = value[more] * _U64(_BASE) + hashes[first[more] + k]
        grams = np.concatenate((grams, mix(value + words[short].astype(np.uint64))))
        gram_owner = np.concatenate((gram_owner, short))
        order = np.argsort(gram_owner, kind="stable")
        grams, gram_owner = grams[order], gram_owner[order]
    bounds = np.concatenate(([0], np.cumsum(np.bincount(gram_owner, minlength=rows))))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            grams[a:b].sort()
    keep = np.ones(len(grams), dtype=bool)
    keep[1:] = (grams[1:] != grams[:-1]) | (gram_owner[1:] != gram_owner[:-1])
    counts = np.bincount(gram_owner[keep], minlength=rows)
    return grams[keep], np.concatenate(([0], np.cumsum(counts)))

"""Words and shingles of whole texts as numpy arrays of 64-bit hashes.

Texts come as Arrow string arrays; their bytes are hashed in place, a block at
a time, so memory stays near a few times the block size plus eight bytes a word,
however long one text is.  ASCII letters are lower-cased; words are runs of
bytes other than space and the five ASCII control spaces.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SHINGLE = 5
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64).copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


EXACT = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]
_BASE = 0xD6E8FEB86659FD93
_PLACES = mixed(np.arange(301, 301 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers and their inverses: (sums[e] - sums[s]) * inverse[s] is the
    hash of bytes s to e, wherever they stand."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The array's bytes and the offsets of its texts (one more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more than texts)."""
    hashes, firsts, _, _ = hash_spans(*text_bytes(texts))
    return hashes, firsts


def hash_spans(raw: np.ndarray, at: np.ndarray, breaks: np.ndarray = SPACES,
               codes: np.ndarray = FOLDED) -> tuple[np.ndarray, ...]:
    """Hashes, texts' first words, and the begins and ends (exclusive) of the runs of bytes
    that are not in ``breaks``; bytes of one code are alike."""
    firsts, hashes, spans, seen, start = np.zeros(len(at), np.int64), [], [], 0, 0
    filled = 0
    while start < len(raw):
        stop = min(len(raw), start + BLOCK)
        while stop < len(raw) and not breaks[raw[stop - 1]]:  # never cut a word
            back = np.flatnonzero(breaks[raw[start:stop]]) if stop - start <= BLOCK else ()
            stop = start + int(back[-1]) + 1 if len(back) else min(len(raw), 2 * stop - start)
        block = raw[start:stop]
        ink = ~breaks[block]
        low, high = np.searchsorted(at, [start, stop], "left")
        cuts = at[low:high] - start
        begins = ink.copy()
        begins[1:] &= ~ink[:-1]
        cuts = cuts[cuts < len(block)]
        begins[cuts] = ink[cuts]
        begins = np.flatnonzero(begins)
        ends = ink.copy()
        ends[:-1] &= ~ink[1:]
        before = cuts[cuts > 0] - 1
        ends[before] = ink[before]
        ends = np.flatnonzero(ends)
        up, down = powers(1 << max(20, (len(block) - 1).bit_length()))
        sums = np.cumsum(codes[block] * up[:len(block)], dtype=np.uint64)
        whole = sums[ends] - np.where(begins > 0, sums[begins - 1], np.uint64(0))
        hashes.append(mixed(whole * down[begins] + (ends - begins).astype(np.uint64)))
        spans.append((begins + start, ends + start + 1))
        firsts[low:high] = seen + np.searchsorted(begins, at[low:high] - start)
        filled, seen, start = high, seen + len(begins), stop
    firsts[filled:] = seen
    if not hashes:
        return np.zeros(0, np.uint64), firsts, np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, ends = (np.concatenate(part) for part in zip(*spans, strict=True))
    return np.concatenate(hashes), firsts, begins, ends


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of one text's runs of five words; a shorter text is one shingle, an empty one none."""
    size = min(SHINGLE, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        runs += words[place:len(words) - size + 1 + place] * _PLACES[place]
    return mixed(runs)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The text's distinct shingles, ascending."""
    found = shingle_hashes(words)
    found.sort()
    return found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


def small_slices(batch: pa.RecordBatch, column: str, size: int = 16 << 20
                 ) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text, or one text."""
    ends = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
    start = 0
    while start < batch.num_rows:
        room = (ends[start - 1] if start else 0) + size
        stop = max(start + 1, int(np.searchsorted(ends, room, "right")))
        yield batch.slice(start, stop - start)
        start = stop

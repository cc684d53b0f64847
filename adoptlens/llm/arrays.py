"""Word boundaries, word hashes and shingles of whole Arrow batches, as numpy arrays.

Texts are read as one run of UTF-8 bytes with an offset per document. White space is one of
the bytes 0x20 and 0x09-0x0D, none of which occurs inside a longer UTF-8 character, so words
can be found on bytes. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
#: Bytes of text to hash at once where no more are needed together: it takes up to fifty times that much memory.
HASHED_BYTES = 256 << 10
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Kept(dict):
    """What this process has computed. It is not sent along with code that uses it."""

    def __reduce__(self):
        return _Kept, ()


_powers = _Kept()

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


def powers(which: str, n: int) -> np.ndarray:
    """The first n powers, modulo 2**64, of the hash base ("up") or of its inverse ("down")."""
    if which not in _powers or len(_powers[which]) < n:
        step = np.full(n + n // 8, _BASE if which == "up" else _INVERSE, _U)
        step[:1] = 1
        _powers[which] = np.cumprod(step, out=step)
    return _powers[which][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each text begins and ends."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text.

    An entry of a list column counts as 64 bytes: it stands for a piece of text.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = pc.multiply(pc.list_value_length(values), 64) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if not len(sizes):
            continue
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                inside: np.ndarray = ~SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each document."""
    word = inside[data]
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    start[first], end[last] = word[first], word[last]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_or_sign_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_bounds`, but every character of a script written without spaces is a word."""
    starts, ends, before = word_bounds(data, offsets)
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return starts, ends, before
    a, b = data[lead], data[lead + 1]
    # Thai and Lao; Burmese and Khmer; kana and ideographs; their compatibility and wide forms; rare ideographs.
    alone = (((a == 0xE0) & (b >= 0xB8) & (b <= 0xBB)) | ((a == 0xE1) & np.isin(b, [0x80, 0x81, 0x82, 0x9E, 0x9F]))
             | ((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xEF) & (b >= 0xA4) & (b <= 0xBE) & ~((b >= 0xAC) & (b <= 0xBB)))
             | ((a == 0xF0) & (b >= 0xA0)))
    lead = lead[alone]
    cuts = np.union1d(lead, lead + np.where(data[lead] >= 0xF0, 4, 3))
    word = np.searchsorted(starts, cuts, "right") - 1
    cuts = cuts[(cuts > starts[word]) & (cuts < ends[word])]
    starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(starts, offsets)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, _U)
    total[1:] = BYTE_CODES[data]
    total[1:] *= powers("up", len(data))
    np.cumsum(total, out=total)
    return mix((total[ends] - total[starts]) * powers("down", len(data) + 1)[starts] + (ends - starts).astype(_U))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, from running sums over the data.

    A sum takes many times the room of the data, so spans in rising order are hashed part by part.
    """
    if len(data) <= HASHED_BYTES or not len(starts) or (starts[1:] < starts[:-1]).any():
        return _span_hashes(data, starts, ends)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), HASHED_BYTES)), len(starts)))
    out = np.empty(len(starts), _U)
    for a, b in zip(cuts, cuts[1:]):
        first = starts[a]
        out[a:b] = _span_hashes(data[first:ends[a:b].max()], starts[a:b] - first, ends[a:b] - first)
    return out


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the document of each.

    A document with fewer words gives one shingle of its whole word sequence; one without
    words gives none.
    """
    n = np.diff(offsets)
    doc = np.repeat(np.arange(len(n)), n)
    left = offsets[1:][doc] - np.arange(len(words))
    out = np.zeros(len(words), _U)
    for k in range(min(size, len(words))):
        here = words[k:] * powers("up", size + 1)[k + 1]
        if k:
            here = np.where(left[:len(words) - k] > k, here, _U(0))
        out[:len(words) - k] += here
    whole = (left >= size) | ((n[doc] < size) & (left == n[doc]))
    return mix(out[whole] + np.minimum(n[doc][whole], size).astype(_U)), doc[whole]


def distinct(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashes in rising order; ``doc`` must be in rising order."""
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(doc[order], kind="stable")]
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def fill(sizes: np.ndarray) -> np.ndarray:
    """Offsets of groups with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes)])

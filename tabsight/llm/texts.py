"""Array code shared by the text operators.

Tasks receive texts as Arrow string arrays.  The functions here find and hash
the words of many texts at once in numpy, over slices of bounded size, so a
batch of long texts needs little more memory than the batch itself.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Every byte, with A-Z mapped to a-z.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32

SLICE_BYTES = 2 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of whole texts of about ``limit``
    bytes and yield each as (UTF-8 bytes, offsets); NULL counts as empty.  A
    text longer than the limit comes alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield (data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = mixed(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    todo, at, left = None, starts, lengths
    while len(at):
        part = eights[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        if todo is None:
            out = mixed(out ^ part)
            todo = np.flatnonzero(left > 8)
            at, left = at[todo] + 8, left[todo] - 8
        else:
            out[todo] = mixed(out[todo] ^ part)
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


@dataclass
class Words:
    """The white-space separated words of a run of texts."""
    starts: np.ndarray      # first byte of each word
    ends: np.ndarray        # byte after each word
    hashes: np.ndarray      # 64-bit hash of each word
    offsets: np.ndarray     # words before each text, and the total

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All runs of ``n`` words within a text: their hashes, the index of
        their first words, and for each text (and the end) the number of runs
        before it."""
        counts = np.diff(self.offsets)
        total = len(self.hashes)
        runs = np.maximum(counts - n + 1, 0)
        before = np.concatenate([[0], np.cumsum(runs)])
        if total < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), before
        h = self.hashes[:total - n + 1].copy()
        for k in range(1, n):
            h = mixed(h + np.uint64(k)) + self.hashes[k:total - n + 1 + k]
        h = mixed(h)
        at = np.flatnonzero(np.arange(total - n + 1) + n
                            <= np.repeat(self.offsets[1:], counts)[:total - n + 1])
        return h[at], at, before


def give_back_memory() -> None:
    """Return freed memory to the system at the end of a task.  Arrow and the C
    library otherwise keep it in the worker, which waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)     # only in glibc
    if trim:
        trim(0)


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``marks`` (one value per byte or word) over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of each text; texts never share one."""
    size = len(data)
    solid = ~WHITE[data]
    inner = offsets[(offsets > 0) & (offsets < size)]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[inner] = solid[inner]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:]
    finishes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, span_hashes(data, starts, ends - starts),
                 np.searchsorted(starts, offsets))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns an operator is about to add, in any letter
    case: an operator's own columns replace older ones of the same name."""
    taken = {n.lower() for n in names}
    return df.select([df[c] for c in df.columns if c.lower() not in taken])

"""Token ids of a corpus in ORC files.

Texts are encoded in id order and stored one row per document.  ORC keeps the
ids run-length encoded in stripes, with row indexes and Bloom filters on the
document id: readers split the files by stripe, and a lookup of a few
documents skips every stripe whose index rules them out.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.llm.ordering import in_global_order, starts_of_parts
from tabsight.llm.piece_ids import PieceIds
from tabsight.llm.texts import WHITE, give_back_memory, span_hashes, text_slices

ORC_OPTIONS = {"compression": "zstd", "orc.create.index": "true",
               "orc.row.index.stride": "1000", "orc.bloom.filter.fpp": "0.01"}

# First bytes of the UTF-8 characters beyond ASCII that are white space.
_WIDE_WHITE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

# ASCII letters, and the second bytes of Latin-1 letters, whose first is 0xC3.
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_WIDE_LETTER = np.array([128 <= b < 192 and chr(b + 64).isalpha() for b in range(256)])

# Distinct pieces that a worker remembers the ids of.
REMEMBERED = 1_000_000
# New words that are encoded as one text.
LINES = 50
# Bytes of text encoded at once.
SLICE = 1 << 20
ROWS = 2000


def _piece_starts(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that the pieces' ids join to the text's ids.

    Byte-level tokenizers cut words before they merge bytes: a single space
    belongs to the word after it, a single line break stands alone.  Longer
    white space stays inside a piece.  The ``marks`` are the bytes before which
    a word ends, so a word is one piece whatever punctuation follows it.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        before, here, after = data[:-2], data[1:-1], data[2:]
        single = ~WHITE[before] & ~WHITE[after] & ~_WIDE_WHITE[after]
        line = single & (here == 0x0A)
        cut[1:-2] = single & (here == 0x20) | line
        cut[2:-1] |= line
    # At the ends of a text its neighbour's bytes say nothing.
    ends = offsets[1:-1]
    ends = ends[(ends > 0) & (ends < n)]
    for near in (ends - 1, ends, ends + 1):
        cut[near[near < n]] = False
    if n:
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & _WIDE_LETTER[data[1:]]
        cut[1:-1] |= letter[:-1] & marks[data[1:]]
    cut[offsets] = True
    cut[n] = False
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known = PieceIds(REMEMBERED)
        # Added tokens are found before words are, so none may be cut; an
        # apostrophe can belong to the word before it.
        inside = "".join(t.content[1:] for t in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = np.array([chr(b) in punctuation and chr(b) not in inside + "'" for b in range(256)])
        line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.line_break = line_break[0] if len(line_break) == 1 else None

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and all ids in a row.  Words are encoded
        many at once, one a line: a line break next to them is always a token
        of its own.  Pieces with other white space are encoded alone."""
        words = [piece.removeprefix(" ") for piece in pieces]
        joined = np.array([word.split() == [word] for word in words]) & (self.line_break is not None)
        sizes = np.empty(len(pieces), np.int32)

        lines = [pieces[i] for i in np.flatnonzero(joined)]
        found = self._ids(["\n".join(lines[i:i + LINES]) + "\n" for i in range(0, len(lines), LINES)])
        of_lines = np.fromiter(chain.from_iterable(found), np.int32)
        breaks = of_lines == self.line_break
        sizes[joined] = np.diff(np.flatnonzero(breaks), prepend=-1) - 1
        found = self._ids([pieces[i] for i in np.flatnonzero(~joined)])
        sizes[~joined] = [len(ids) for ids in found]

        ids = np.empty(sizes.sum(), np.int32)
        from_lines = np.repeat(joined, sizes)
        ids[from_lines] = of_lines[~breaks]
        ids[~from_lines] = list(chain.from_iterable(found))
        return sizes, ids

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and their offsets."""
        starts = _piece_starts(data, offsets, self.marks)
        lengths, raw = np.diff(np.append(starts, len(data))), data.tobytes()

        def learn(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return self._learn([raw[a:a + k].decode("utf-8", "replace")
                                for a, k in zip(starts[places].tolist(), lengths[places].tolist())])

        sizes, ids = self.known.look_up(span_hashes(data, starts, lengths), learn)
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        bounds = before[np.searchsorted(starts, offsets)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send tasks at most ``ROWS`` rows at once while a table is written.  Texts
    and ids of a batch lie in memory on both sides, beside the sort's."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the ids to ORC files under ``path``
    in ascending id order.

    ``tokenizer`` is a tokenizers JSON file that every worker can read.  A
    NULL or empty text has the end id alone.  Rows with the same id stay, in
    the order of their texts' checksums; NULL ids come first.  Other columns
    are ignored.  Rows: id, ``part`` (the file's place in the order),
    ``before`` (ids of earlier documents in the file), ``n_tokens``, ``tokens``.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.crc32(F.col(text_column).cast("binary")).alias("sum"))
    kind = rows.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for data, offsets in text_slices(batch.column("text"), SLICE):
                ids, bounds = code.encode(data, offsets, end_id)
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, n), pa.array(np.full(n, part, np.int32)),
                     pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                    ["id", "part", "before", "n_tokens", "tokens"])
                row, before = row + n, before + int(bounds[-1])
        give_back_memory()

    files = (in_global_order(rows, ["id", "sum"])
             .mapInArrow(encoded, f"id {kind}, part int, before long, n_tokens long, tokens array<int>")
             .withColumnRenamed("id", id_column))
    with small_batches(docs.sparkSession):
        files.write.options(**ORC_OPTIONS).option("orc.bloom.filter.columns", id_column).orc(path)


def read_token_files(spark: SparkSession, path: str,
                     ids: Iterable | None = None, id_column: str = "doc_id") -> DataFrame:
    """Rows of the token files; ``ids`` reads only the stripes that may hold
    those documents."""
    rows = spark.read.orc(path)
    return rows if ids is None else rows.filter(F.col(id_column).isin(list(ids)))


def token_starts(files: DataFrame) -> DataFrame:
    """Add ``start`` to token file rows: ids of all documents before it."""
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    return (files.join(starts_of_parts(totals, "part", "tokens", "_before"), "part")
            .withColumn("start", F.col("_before") + F.col("before")).drop("_before"))


@F.arrow_udf(T.LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian 32-bit integers."""
    ids = np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), "<i4")
    bounds = tokens.offsets.to_numpy()
    raw = memoryview(ids).cast("B")
    return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])],
                    pa.int64())

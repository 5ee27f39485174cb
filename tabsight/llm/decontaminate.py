"""Find benchmark passages in training documents.

The search is Wu-Manber's for many strings at once.  Test strings are windows
of consecutive benchmark words.  A table over short blocks of characters says
how far the search may jump when a block ends at the current place; where it
may not jump, a bucket of strings with that ending is compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.llm.texts import FOLDED, text_slices, without
from tabsight.session import materialize

WINDOW = 13

# Benchmark words searched for at a time.  A task holds the tables of one such
# block, about 300 bytes a word; larger benchmarks take more passes.
BLOCK_WORDS = 500_000

# Bytes as they count for matching: letters folded, all that is no letter,
# digit or part of a wider character turned into a space.
PLAIN = FOLDED.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20
_PLAIN = PLAIN.tobytes()


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text: ASCII letters, digits and all wider
    characters."""
    return text.translate(_PLAIN).split()


class _Search:
    """Shift table and buckets for strings that are at least ``least`` long."""

    def __init__(self, strings: dict[bytes, list], least: int):
        # Longer blocks for more text, so that most blocks occur in no string.
        self.block = min(least, 4 + len(str(len(strings))) * 2)
        self.least, self.far = least, least - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list] = defaultdict(list)
        for string, items in strings.items():
            for end in range(self.block, least + 1):
                part = string[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.far), least - end)
            self.buckets[string[least - self.block:least]].append((string, items))

    def find(self, text: bytes) -> Iterator[tuple[int, bytes, list]]:
        at, size, block, far = self.least, len(text), self.block, self.far
        shift = self.shift.get
        while at <= size:
            part = text[at - block:at]
            jump = shift(part, far)
            if jump:
                at += jump
                continue
            start = at - self.least
            for string, items in self.buckets[part]:
                if text.startswith(string, start):
                    yield start, string, items
            at += 1


class Patterns:
    """All windows of a set of items, ready to search for.

    Strings are grouped by length, because the shortest string of a search
    bounds every jump."""

    def __init__(self, items: list[tuple], window: int):
        strings: dict[bytes, list] = defaultdict(list)
        for item_id, text in items:
            words = plain_words(text or b"")
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                string = b" " + b" ".join(words[i:i + window]) + b" "
                if item_id not in strings[string]:
                    strings[string].append(item_id)
        groups: dict[int, dict] = defaultdict(dict)
        for string, ids in strings.items():
            groups[min(len(string).bit_length(), 7)][string] = ids
        self.searches = [_Search(g, min(map(len, g))) for g in groups.values()]

    def find(self, words: list[bytes]) -> tuple[set, np.ndarray]:
        """Items that occur in a text, and which of its words they cover."""
        text = b" " + b" ".join(words) + b" "
        found = [hit for search in self.searches for hit in search.find(text)]
        items, covered = set(), np.zeros(len(words) + 1, np.int64)
        if found:
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
            first = np.searchsorted(spaces, [start for start, _, _ in found])
            for word, (_, string, ids) in zip(first, found):
                covered[word] += 1
                covered[word + string.count(b" ") - 1] -= 1
                items.update(ids)
        return items, np.cumsum(covered)[:-1] > 0


def _spans(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]).astype(np.int8)))
    return [{"first": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple]]:
    """Items in blocks of bounded size, read from the table as they come."""
    block, size = [], 0
    rows = (benchmark.select(F.col(id_column).cast("string"), F.col(text_column).cast("binary"))
            .distinct().toLocalIterator())
    for item_id, text in rows:
        block.append((item_id, bytes(text or b"")))
        size += len(text or b"") // 5 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW,
                  text_column: str = "text", item_id: str = "item_id",
                  item_text: str = "text", into: str = "passages") -> DataFrame:
    """Search every whole text for every window of ``window`` consecutive
    words of an item; an item of fewer words is one window.

    Adds a struct column ``into``: ``n_words``; ``items``, the ids of
    items with a window in the text, sorted as strings; ``spans``, the runs
    of words (first, end) that occurring windows cover; ``n_hit``, the words
    in them.  NULL and empty texts have no words; items without words match
    nothing; items with a NULL id cover words but aren't listed; an existing
    column of that name is replaced.
    """
    kind = T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])))])
    arrow_kind = pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))])

    def searched(block: list[tuple], first: bool):
        made: list[Patterns] = []

        def one(text: bytes, before: dict | None) -> dict:
            words = plain_words(text)
            items, covered = made[0].find(words)
            if before:
                items.update(before["items"])
                for s in before["spans"]:
                    covered[s["first"]:s["end"]] = True
            return {"n_words": len(words), "n_hit": int(covered.sum()),
                    "items": sorted(i for i in items if i is not None),
                    "spans": _spans(covered) if items else []}

        def search(texts: pa.Array, *before: pa.Array) -> pa.Array:
            made or made.append(Patterns(block, window))
            earlier = iter(before[0].to_pylist()) if before else None
            return pa.array(
                [one(raw[a:b], next(earlier) if earlier else None)
                 for data, offsets in text_slices(texts) for raw in [data.tobytes()]
                 for a, b in zip(offsets[:-1], offsets[1:])], arrow_kind)

        # The number of arguments tells Spark how to call the function.
        if first:
            return F.arrow_udf(lambda texts: search(texts), kind)
        return F.arrow_udf(lambda texts, before: search(texts, before), kind)

    found = without(docs, into)
    first = True
    for block in _blocks(benchmark, item_id, item_text):
        text = F.col(text_column)
        if first:
            found = found.withColumn(into, searched(block, True).asNondeterministic()(text))
        else:
            found = materialize(found, into).withColumn(
                into, searched(block, False).asNondeterministic()(text, F.col(into)))
        first = False
    if first:
        found = found.withColumn(into, searched([], True).asNondeterministic()(F.col(text_column)))
    return found


def is_contaminated(passages: str = "passages") -> Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return F.expr(f"{passages}.n_hit > 0 AND 20 * {passages}.n_hit >= {passages}.n_words")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """The documents that aren't contaminated, with their columns."""
    return (find_passages(docs, benchmark, into="_passages", **columns)
            .filter(~is_contaminated("_passages")).drop("_passages"))


def items_digest(passages: str = "passages") -> Column:
    """SHA-256 of the found items' ids, joined by commas."""
    return F.sha2(F.array_join(F.col(f"{passages}.items"), ",").cast("binary"), 256)

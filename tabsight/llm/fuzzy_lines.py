"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared as sets of character runs.  MinHash signatures cut into
bands bring similar lines together; exact Jaccard similarity confirms a pair;
distributed union-find joins pairs to groups, of which one line stays.

Only groups matter, so lines of a band that are linked already aren't compared
again: first each band's lines are compared with a few of them, then all pairs
between different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.llm.components import components
from tabsight.llm.texts import FOLDED, mixed, text_slices
from tabsight.session import materialize

RUN = 8                 # bytes in a character run
SIMILAR = 0.8
BANDS, ROWS = 14, 5     # finds 99.6 % of the pairs with similarity 0.8

_FACTORS = (mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
CELLS = 1 << 23

# Lines of a band that all its others are compared with in one turn.
COMPARED = 4

# 64-bit words of a line's sketch.
WORDS = 8

# One in so many lines is compared with other groups before the rest: what that
# links needs no comparison with the others.
EARLY = 8


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 8-byte runs of each line and where each line's begin; a
    shorter line has one run, padded."""
    padded = np.concatenate([FOLDED[data], np.zeros(RUN, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - RUN + 1, 1)
    begins = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(offsets[:-1] - begins, counts)
    runs = eights[at]
    short = np.flatnonzero(sizes < RUN)
    runs[begins[short]] &= (np.uint64(1) << (sizes[short] * 8).astype(np.uint64)) - np.uint64(1)
    return mixed(runs), begins


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, line) for every different line of a batch and each of its bands."""
    for batch in batches:
        lines, first = np.unique(batch.column("line_id").to_numpy(), return_index=True)
        row = 0
        for data, offsets in text_slices(batch.column("line").take(pa.array(first)), 1 << 20):
            runs, begins = _runs(data, offsets)
            runs = (runs >> np.uint64(32)).astype(np.uint32)
            n = len(begins)
            for band in range(BANDS):
                key = np.full(n, band, np.uint64)
                for factor in _FACTORS[band * ROWS:(band + 1) * ROWS]:
                    key = mixed(key + np.minimum.reduceat(runs * factor, begins))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(lines[row:row + n])], ["band", "line_id"])
            row += n


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with the size of its set of runs and a sketch of it: bit k
    tells whether an odd number of runs fall on k.  Two sketches never differ
    in more bits than their sets in runs."""
    bits = 64 * WORDS
    for batch in batches:
        row = 0
        for data, offsets in text_slices(batch.column("line")):
            runs, begins = _runs(data, offsets)
            sets = [np.unique(x) for x in np.split(runs, begins[1:])]
            n, sizes = len(sets), np.array([len(x) for x in sets])
            cells = np.repeat(np.arange(n) * bits, sizes) + (np.concatenate(sets) % np.uint64(bits)).astype(np.int64)
            odd = np.bincount(cells, minlength=n * bits).astype(np.uint8) & 1
            words = np.packbits(odd).view(np.int64).reshape(n, WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("line_id").slice(row, n), pa.array(sizes.astype(np.int32)),
                 *(pa.array(np.ascontiguousarray(words[:, k])) for k in range(WORDS))],
                ["line_id", "size", *(f"w{k}" for k in range(WORDS))])
            row += n


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("a", "b"):
            sets: list[np.ndarray] = []
            for data, offsets in text_slices(batch.column(name)):
                runs, begins = _runs(data, offsets)
                sets += [np.unique(x) for x in np.split(runs, begins[1:])]
            sides.append(sets)
        keep = []
        for a, b in zip(*sides):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(both >= SIMILAR * (len(a) + len(b) - both))
        yield batch.select(["one_root", "other_root"]).filter(pa.array(keep, pa.bool_()))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_lines``, its lines that aren't blank, and
    ``repeated``, the numbers (from 0) of those that repeat an earlier line of
    the corpus with similarity 0.8 or more, or are linked to one by such lines.

    Earlier means a smaller id, then a smaller line number.  NULL, empty and
    blank texts have no lines.  Rows that share an id count as one document.
    """
    lines = (docs.select(F.col(id_column).alias("id"),
                         F.posexplode(F.split(text_column, "\n")).alias("line_no", "line"))
             .filter(r"line RLIKE '\\S'").withColumn("line_id", F.xxhash64("line")))
    bands = lines.select("line_id", "line").mapInArrow(_banded, "band long, line_id long")
    band = Window.partitionBy("band")
    shared = materialize(
        bands.withColumn("first", F.min("line_id").over(band)).withColumn("last", F.max("line_id").over(band))
        .filter("first <> last").select("band", "line_id").distinct(), "bands")
    roots = _roots(shared, _texts(shared.select("line_id").distinct(), lines))

    places = (lines.select("id", "line_no", "line_id").join(roots, "line_id", "left")
              .select("id", "line_no", F.coalesce("root", "line_id").alias("root")))
    places = materialize(places, "places")
    earliest = places.groupBy("root").agg(F.min(F.struct("id", "line_no")).alias("kept"))
    repeats = F.when(~F.struct("id", "line_no").eqNullSafe(F.col("kept")), F.col("line_no"))
    found = (places.join(earliest, "root").groupBy("id")
             .agg(F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_list(repeats)).alias("repeated")))
    return (docs.select(F.col(id_column).alias("_id")).join(found, F.col("_id").eqNullSafe(F.col("id")), "left")
            .select(F.col("_id").alias(id_column), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def _texts(wanted: DataFrame, lines: DataFrame) -> DataFrame:
    """(line_id, line) of the wanted lines, found again in the corpus; a bit
    table of fixed size holds back nearly all other lines."""
    cells = wanted.select(F.pmod("line_id", F.lit(CELLS)).cast("int")).distinct().toArrow()
    bits = np.zeros(CELLS, bool)
    bits[cells.column(0).to_numpy()] = True
    table = np.packbits(bits).tobytes()

    def marked(ids: pa.Array) -> pa.Array:
        cell = ids.to_numpy() % CELLS
        byte = np.frombuffer(table, np.uint8)[cell >> 3]
        return pa.array((byte >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1)

    return materialize(
        lines.select("line_id", "line").filter(F.arrow_udf(marked, T.BooleanType())("line_id"))
        .join(wanted, "line_id", "left_semi").dropDuplicates(["line_id"]), "texts")


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The groups' roots for those pairs whose lines are similar."""
    return (pairs.join(texts.select(F.col("line_id").alias("other"), F.col("line").alias("b")), "other")
            .join(texts.select(F.col("line_id").alias("one"), F.col("line").alias("a")), "one")
            .select("one_root", "other_root", "a", "b")
            .mapInArrow(_confirmed, "one_root long, other_root long").distinct())


def _roots(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """(line_id, root) of all lines in the bands: the smallest line that
    similar lines of the same band lead to."""
    words = [f"w{k}" for k in range(WORDS)]
    sketches = texts.mapInArrow(_sketched, f"line_id long, size int, {', '.join(f'{w} long' for w in words)}")
    bands = materialize(bands.join(sketches, "line_id"), "bands")
    facts = ["line_id", "root", "size", *words]
    # Sets with similarity 0.8 differ in at most a ninth of their sizes' sum.
    differ = " + ".join(f"bit_count({w} ^ one_{w})" for w in words)
    near = f"root <> one_root AND 9 * ({differ}) <= size + one_size AND 9 * abs(size - one_size) <= size + one_size"

    def compared(some: DataFrame, rooted: DataFrame, which: str = "true") -> DataFrame:
        pairs = (some.join(rooted, "band").filter(near).filter(which)
                 .select(F.least("one_line_id", "line_id").alias("one"),
                         F.greatest("one_line_id", "line_id").alias("other"),
                         F.expr("if(one_line_id < line_id, one_root, root)").alias("one_root"),
                         F.expr("if(one_line_id < line_id, root, one_root)").alias("other_root")).distinct())
        return materialize(_confirm(pairs, texts), "links")

    def joined(rooted: DataFrame, links: DataFrame) -> DataFrame:
        """Only the roots take part in further links."""
        found = components(links, "one_root", "other_root").select(F.col("node").alias("root"), F.col("root").alias("new"))
        return materialize(rooted.join(found, "root", "left").withColumn("root", F.coalesce("new", "root")).drop("new"),
                           "rooted")

    most = 0
    rooted = bands.withColumn("root", F.col("line_id"))
    for turn in count():
        # Other lines each turn, for as long as that links many.
        picks = [F.min(F.struct(F.xxhash64("line_id", F.lit(turn * COMPARED + k)).alias("place"), *facts))
                 for k in range(COMPARED)]
        few = (rooted.groupBy("band").agg(F.array_distinct(F.transform(
                   F.array(*picks), lambda p: F.struct(*(p[f].alias(f"one_{f}") for f in facts)))).alias("few"))
               .select("band", F.inline("few")))
        more = compared(few, rooted)
        linked = more.count()
        if linked:
            rooted = joined(rooted, more)
        most = max(most, linked)
        if 10 * linked <= most:     # the rest is cheaper to find pair by pair
            break

    # All pairs between groups; a band's largest group is only compared with
    # the others, never with itself.
    for early in (EARLY, 1):
        largest = (rooted.groupBy("band", "root").agg(F.count(F.lit(1)).alias("lines"))
                   .groupBy("band").agg(F.max_by("root", F.struct("lines", "root")).alias("largest"),
                                        F.count(F.lit(1)).alias("groups"))
                   .filter("groups > 1").drop("groups"))
        split = rooted.join(largest, "band")
        minor = split.filter("root <> largest").select("band", *(F.col(f).alias(f"one_{f}") for f in facts))
        if early > 1:
            more = compared(minor, split.filter(F.pmod(F.xxhash64("line_id"), F.lit(early)) == 0))
        else:
            more = compared(minor, split, "root = largest OR line_id > one_line_id")
        if not more.isEmpty():
            rooted = joined(rooted, more)
    return rooted.select("line_id", "root").distinct()


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with repeated lines taken out of their texts.  Every row
    counts as a document of its own, also if its id is NULL or not unique."""
    rows = materialize(docs.withColumn("_row", F.struct(
        F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("place"))), "documents")
    found = repeated_lines(rows, "_row", text_column).filter("size(repeated) > 0").select("_row", "repeated")
    found = materialize(found.withColumnRenamed("repeated", "_repeated"), "repeated")
    kept = F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains("_repeated", i))
    return (rows.join(found, "_row", "left").withColumn(
        text_column, F.when(F.col("_repeated").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col(text_column)))
        .select(*docs.columns))

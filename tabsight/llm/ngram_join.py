"""Join of documents whose sets of word n-grams overlap.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  The join is exact:

1. Documents with equal sets become one node.  The same pass counts all grams
   in a table of fixed size, which gives every gram a place in one fixed order,
   the rarest first.
2. Linked sets share several grams among the first quarter or so of either in
   that order, so inverted lists over just those grams give the candidates.
3. Candidates are searched as a T-occurrence problem with DivideSkip: short
   inverted lists are merged, long ones are probed for what the merge left.

Only components matter, so a list whose documents are linked already yields no
further pairs: first each list's documents are compared with one of them, then
only pairs between different components remain.  As such a pair shares several
lists, each document can leave its longest lists out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import merge
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.llm.components import components
from tabsight.llm.texts import FOLDED, find_words, give_back_memory, mixed, text_slices
from tabsight.session import materialize, materialize_alone

GRAM = 5
SIMILAR = 80        # per cent

# Grams are counted by this many leading bits of their hashes.
CELL_BITS = 22

# Linked sets must share one gram on the lists, and one more for every so many
# grams of the smaller set.  Each set has as many more grams on the lists.
SPARE = 20

# One in so many documents is compared with other components before the rest:
# what that links needs no comparison with the others.
EARLY = 8

# Rows are picked by this many leading bits of their ids' hashes.
PICK_BITS = 25

# Tasks that add up the tables of counts before the last one does.
ADDERS = 16


def gram_sets(texts: pa.Array, n: int = GRAM) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``n``-word runs, with A-Z folded;
    a text of fewer words, but not none, has its whole sequence as one."""
    for data, offsets in text_slices(texts):
        words = find_words(FOLDED[data], offsets)
        grams, _, before = words.grams(n)
        for i in range(len(offsets) - 1):
            if before[i] < before[i + 1]:
                yield np.unique(grams[before[i]:before[i + 1]])
            else:
                whole = words.hashes[words.offsets[i]:words.offsets[i + 1]]
                h = np.uint64(len(whole))
                for w in whole:
                    h = mixed(np.array([h ^ w]))[0]
                yield np.array([h] if len(whole) else [], np.uint64)


def _digest(grams: np.ndarray) -> int:
    """64 bits that stand for a set."""
    return int((mixed(grams).sum() ^ np.uint64(len(grams))).view(np.int64))


def _packed(counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"counts": pa.array([pa.compress(counts, codec="zstd", asbytes=True)])})


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 << CELL_BITS, codec="zstd", asbytes=True), np.uint32)


def _cells(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - CELL_BITS)


def _mark_sets(docs: DataFrame, n: int) -> DataFrame:
    """Each document's id with size and digest (its node) of its set, and one
    row per task with the ``counts`` of the grams it has seen."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            found = []
            for grams in gram_sets(batch.column(1), n):
                found.append((len(grams), _digest(grams) if len(grams) else None))
                counts[_cells(grams)] += np.uint32(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)),
                 pa.nulls(len(found), pa.binary())], names)
        if kind:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                 _packed(counts).column(0)], names)
        give_back_memory()

    names = ["id", "size", "node", "counts"]
    return docs.select("id", "text").mapInArrow(marked, T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("size", T.LongType()),
        T.StructField("node", T.LongType()), T.StructField("counts", T.BinaryType())]))


def _gram_ranks(counts: DataFrame) -> np.ndarray:
    """For every cell of the table, how frequent its grams are: 0 to 127, in
    quarters of a power of two.  Tasks add the tables up one at a time."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for packed in batch.column(0):
                total += _unpacked(packed.as_py())
        yield _packed(total)

    total = (counts.repartition(ADDERS).mapInArrow(added, "counts binary")
             .repartition(1).mapInArrow(added, "counts binary").first())
    return np.minimum(4 * np.log2(1 + _unpacked(total[0]).astype(np.float32)), 127).astype(np.uint8)


def in_order(grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The grams as ascending numbers, the rarest first: seven bits of rank,
    then the gram's hash."""
    rank = ranks[_cells(grams)].astype(np.uint64)
    return np.sort((rank << np.uint64(56) | grams >> np.uint64(8)).view(np.int64))


def _place(column: str):
    """Where a value has its bit in a table of ``picked_places``."""
    return F.shiftrightunsigned(F.xxhash64(column), 64 - PICK_BITS)


def picked_places(values: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for each of the ``values``, in
    words of 64.  Rows are picked by it where they are read; a few others may
    share a bit with them."""
    (column,) = values.columns
    words = (values.select(_place(column).alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toArrow())
    table = np.zeros(1 << PICK_BITS - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def ordered_sets(rows: DataFrame, n: int, ranks: np.ndarray, similar: int | None = None,
                 picked: np.ndarray | None = None) -> DataFrame:
    """(node, size, grams) of the rows' sets: all grams in order, or with
    ``similar`` only the first ones, which go on the lists: a linked set has
    one of them too, and one more for every ``SPARE`` of its grams.  With
    ``picked``, only of rows whose ids are in that table.  Each task leaves
    out sets that it has seen before; other tasks may have them too."""
    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            if picked is not None:
                place = batch.column("place").to_numpy()
                batch = batch.filter(pa.array((picked[place >> 6] >> (place & 63) & 1).astype(bool)))
            nodes, sizes, sets = [], [], []
            for grams in gram_sets(batch.column("text"), n):
                size, node = len(grams), _digest(grams)
                if size and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sizes.append(size)
                    sets.append(in_order(grams, ranks)[:size - unlisted(size, similar) if similar else size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(sets, pa.list_(pa.int64()))], ["node", "size", "grams"])
        give_back_memory()

    return (rows.select("text", *([] if picked is None else [_place("id").alias("place")]))
            .mapInArrow(ordered, "node long, size long, grams array<long>"))


def unlisted(size: int, similar: int = SIMILAR) -> int:
    """How many grams of a set aren't on the lists."""
    return -(-similar * size // 100) - 1 - size // SPARE


def least_overlap(a, b, similar: int = SIMILAR):
    """Grams that sets of sizes ``a`` and ``b`` must share to link."""
    return -(-similar * (a + b) // (100 + similar))


def divide_skip(query: np.ndarray, sets: list[np.ndarray], similar: int = SIMILAR) -> np.ndarray:
    """Which of the ``sets`` share enough grams with the query.  All are in the
    order of ``in_order``, so the query's last grams have the longest lists."""
    need = least_overlap(len(query), np.array([len(s) for s in sets]), similar)
    least = min(int(need.min()), len(query))
    long = min(int(least / (0.0085 * math.log(len(sets) + 1) + 1)), least - 1)
    short = query[:len(query) - long]
    # The short lists: for each of these grams, the sets that have it.
    firsts = [s[:np.searchsorted(s, short[-1], "right")] for s in sets]
    grams = np.concatenate(firsts)
    owner = np.repeat(np.arange(len(sets)), [len(f) for f in firsts])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    lists = [owner[a:b].tolist() for a, b in zip(np.searchsorted(grams, short),
                                                 np.searchsorted(grams, short, "right")) if a < b]
    enough = np.zeros(len(sets), bool)
    for i, found in groupby(merge(*lists)):
        total = sum(1 for _ in found)
        rest = sets[i][len(firsts[i]):]
        if total >= need[i] - long and len(rest):       # else the long lists can't make up for it
            at = np.searchsorted(rest, query[len(short):])
            total += np.count_nonzero(rest[np.minimum(at, len(rest) - 1)] == query[len(short):])
        enough[i] = total >= need[i]
    return enough


def _search(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs (one, other) of nodes whose sets link."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one = batch.column("one").to_numpy()
            mine, theirs = batch.column("mine"), batch.column("theirs")
            keep = np.zeros(len(one), bool)
            bounds = np.flatnonzero(np.diff(one, prepend=one[:1] - 1, append=one[-1:] + 1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                keep[a:b] = divide_skip(
                    mine[a].values.to_numpy(), [theirs[i].values.to_numpy() for i in range(a, b)], similar)
            yield batch.select(["one", "other"]).filter(pa.array(keep))

    # Written, so that Spark knows how few they are and leaves the other sets
    # where they are.
    pairs = materialize(pairs, "pairs")
    first = sets.join(pairs.select(F.col("one").alias("node")), "node", "left_semi")
    return (pairs.join(sets.select(F.col("node").alias("other"), F.col("grams").alias("theirs")), "other")
            .join(first.select(F.col("node").alias("one"), F.col("grams").alias("mine")), "one")
            .select("one", "other", "mine", "theirs")
            .mapInArrow(searched, "one long, other long"))


def link_documents(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   n: int = GRAM, similar: int = SIMILAR) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (size of its set of
    ``n``-word runs) and ``component_id``, the smallest id that links lead to.

    Texts link when their sets' Jaccard similarity is at least ``similar``
    per cent.  NULL, empty and wordless texts have empty sets and link with
    nothing.  Repeated rows each get a row.  NULL ids are never a component's
    id unless all its ids are NULL.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return materialize_alone(docs.sparkSession, lambda: _linked(rows, n, similar), "linked").select(
        F.col("id").alias(id_column), "n_shingles", "component_id")


def _linked(rows: DataFrame, n: int, similar: int) -> DataFrame:
    """(id, n_shingles, component_id) of each row."""
    marked = materialize(_mark_sets(rows, n), "marks")
    marks = marked.filter("counts IS NULL").drop("counts")
    ranks = _gram_ranks(marked.filter("counts IS NOT NULL").select("counts"))
    found = _link_nodes(rows, marks, ranks, n, similar)
    roots = (marks.filter("size > 0").groupBy("node").agg(F.min("id").alias("id"))
             .join(found, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root")))
    lowest = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return (marks.join(roots.join(lowest, "root").select("node", "component_id"), "node", "left")
            .select("id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _lists(rows: DataFrame, ranks: np.ndarray, n: int, similar: int) -> DataFrame:
    """(gram, node, size, place, weight, root, single) for the first grams of
    sets that share enough of them with others; each node is its own root."""
    postings = ordered_sets(rows, n, ranks, similar).select(
        "node", "size", F.size("grams").alias("listed"), F.posexplode("grams").alias("place", "gram"))
    gram, node = Window.partitionBy("gram"), Window.partitionBy("node")
    # Copies are dropped where their lists are: that needs no shuffle of its own.
    listed = (postings.withColumn("low", F.min("node").over(gram)).withColumn("high", F.max("node").over(gram))
              .filter("low <> high").drop("low", "high").dropDuplicates(["gram", "node"]))
    # Sets that share too few grams with all others together link with none.
    # Of the rest, those with the fewest grams of their own weigh the most.
    return (listed.withColumn("shared", F.count(F.lit(1)).over(node))
            .filter(f"shared > floor({similar} * size / {100 * SPARE})")
            .select("gram", "node", "size", "place", (F.col("shared") / F.col("listed")).alias("weight"),
                    F.col("node").alias("root"), F.lit(True).alias("single")))


def _full_sets(rows: DataFrame, marks: DataFrame, nodes: DataFrame, ranks: np.ndarray, n: int) -> DataFrame:
    """(node, grams) of the nodes, from one row each, and of the few other rows
    that are picked with them."""
    ids = marks.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"))
    return (ordered_sets(rows, n, ranks, picked=picked_places(ids.select("id")))
            .select("node", "grams").dropDuplicates(["node"]))


def _close(one: str, other: str, similar: int):
    """Whether sets of these sizes can link."""
    return F.expr(f"100 * least({one}, {other}) >= {similar} * greatest({one}, {other})")


def least_shared(one: str, other: str, similar: int = SIMILAR) -> str:
    """How many lists sets of these sizes share at least if they link.  What
    they share beyond the lists is, for one of them, among its unlisted grams."""
    off = (f"ceil({similar} * {x} / 100) - 1 - floor({x} / {SPARE})" for x in (one, other))
    return f"(ceil({similar} * ({one} + {other}) / {100 + similar}) - greatest({', '.join(off)}))"


def without_longest(rooted: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """The lists on which nodes of different roots meet, where each node has
    left out as many of its longest ones as it can spare.

    Sets that link share more than ``size / SPARE`` lists, for the size of the
    smaller one.  So each can leave out that many and they still meet: if the
    shortest list that they share were left out by either, so would all the
    others be.
    """
    gram = Window.partitionBy("gram")
    longest = Window.partitionBy("node").orderBy(F.desc("docs"), "gram")
    return (rooted.drop("weight").select("*", F.count(F.lit(1)).over(gram).alias("docs"),
                                         F.min("root").over(gram).alias("low"),
                                         F.max("root").over(gram).alias("high"))
            .filter("low <> high").drop("low", "high")
            .withColumn("spared", F.expr(f"floor(ceil({similar} * size / 100) / {SPARE})"))
            .withColumn("nth", F.row_number().over(longest)).filter("nth > spared").drop("nth", "docs"))


def _pairs_between(short: DataFrame, similar: int, early: int) -> DataFrame:
    """The pairs (one, other) of nodes with different roots that may link, from
    lists ``without_longest``; with ``early`` over 1, only those with one in so
    many nodes."""
    # Each list's largest component is only compared with the others, never
    # with itself.  On the first lists that a pair shares, both have enough
    # grams left to link.
    largest = (short.groupBy("gram", "root").agg(F.count(F.lit(1)).alias("docs"))
               .groupBy("gram").agg(F.max_by("root", F.struct("docs", "root")).alias("largest"),
                                    F.count(F.lit(1)).alias("parts"))
               .filter("parts > 1").drop("parts"))
    split = short.join(largest, "gram")
    minor = split.filter("root <> largest").select(
        "gram", *(F.col(c).alias(f"one_{c}") for c in ("node", "size", "root", "place", "spared")))
    if early > 1:
        split = split.filter(F.pmod(F.xxhash64("node"), F.lit(early)) == 0)
        which = "true"
    else:
        which = "root = largest OR node > one_node"
    return (minor.join(split, "gram").filter("root <> one_root").filter(which)
            .filter(_close("size", "one_size", similar))
            .filter(f"least(size - place, one_size - one_place)"
                    f" >= ceil({similar} * (size + one_size) / {100 + similar})"
                    f" - floor(least(size, one_size) / {SPARE})")
            .groupBy(F.least("one_node", "node").alias("one"), F.greatest("one_node", "node").alias("other"))
            .agg(F.count(F.lit(1)).alias("shared"),
                 F.first(F.expr(f"floor(least(size, one_size) / {SPARE}) - greatest(spared, one_spared)")).alias("least"))
            .filter("shared > least").select("one", "other"))


def _link_nodes(rows: DataFrame, marks: DataFrame, ranks: np.ndarray, n: int, similar: int) -> DataFrame:
    """(node, root) for all nodes that share a list with another."""
    lists = materialize_alone(rows.sparkSession, lambda: _lists(rows, ranks, n, similar), "lists")
    sets = materialize_alone(
        rows.sparkSession, lambda: _full_sets(rows, marks, lists.select("node").distinct(), ranks, n), "sets")
    found = applied = None
    rooted = lists

    def search(pairs: DataFrame) -> int:
        """Link those of the pairs that are similar and tell how many are."""
        nonlocal found
        more = materialize(_search(pairs, sets, similar), "found")
        linked = more.count()
        if linked:
            links = found.union(more) if found else more
            found = components(links, *links.columns)
        return linked

    def with_roots(some: DataFrame) -> DataFrame:
        """The lists with the roots found since the last call.  Those are
        written first, so that Spark can leave the lists in place if few."""
        nonlocal applied
        new = materialize(found.join(applied, ["node", "root"], "left_anti") if applied else found, "new_roots")
        applied = found
        return materialize(some.join(new.withColumnRenamed("root", "new"), "node", "left")
                           .withColumn("single", F.expr("single AND new IS NULL"))
                           .withColumn("root", F.coalesce("new", "root")).drop("new"), "rooted")

    # Every document on a list is compared with one of them.  At first that is
    # the one with the fewest grams of its own: others may be copies of it.
    # Later it is one that nothing links to yet, if there is any.
    most = 0
    for turn in count():
        weight = F.col("weight") if turn == 0 else F.struct(F.col("single"), F.xxhash64("node", F.lit(turn)))
        hub = F.max(F.struct(weight.alias("weight"), "node", "size", "root")).over(Window.partitionBy("gram"))
        pairs = (rooted.withColumn("hub", hub)
                 .select("node", "size", "root", F.col("hub.node").alias("one"), F.col("hub.size").alias("one_size"),
                         F.col("hub.root").alias("one_root"))
                 .filter("root <> one_root").filter(_close("size", "one_size", similar))
                 .groupBy("one", F.col("node").alias("other"))
                 .agg(F.count(F.lit(1)).alias("shared"),
                      F.first(F.expr(least_shared("size", "one_size", similar))).alias("least"))
                 .filter("shared >= least").select("one", "other"))
        linked = search(pairs)
        if linked:
            rooted = with_roots(rooted)
        most = max(most, linked)
        if 10 * linked <= most:     # the rest is cheaper to find pair by pair
            break

    # What is left are pairs between components.
    short = materialize(without_longest(rooted, similar), "short_lists")
    if search(_pairs_between(short, similar, EARLY)):
        short = with_roots(short)
    search(_pairs_between(short, similar, 1))
    return found if found else lists.select("node", F.col("node").alias("root")).distinct()


def one_per_group(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  **options) -> DataFrame:
    """Keep one row of each component, that with the smallest id, with its
    columns.  Rows count by id and text: different texts that share an id are
    told apart, and of rows equal in both any one stays.  Rows without words
    all stay, as do rows with a NULL id that nothing links to."""
    rows = docs.withColumn("_row", F.struct(F.col(id_column).alias("id"),
                                            F.xxhash64(text_column).alias("text")))
    linked = link_documents(rows, id_column="_row", text_column=text_column, **options)
    # Written, so that Spark knows its size before it joins the texts with it.
    copies = materialize(
        linked.filter("n_shingles > 0").groupBy("_row")
        .agg(F.first("component_id").alias("kept"), F.count(F.lit(1)).alias("rows"))
        .filter("rows > 1 OR _row <> kept").select("_row", (F.col("_row") == F.col("kept")).alias("kept")), "copies")
    single = rows.join(copies, "_row", "left_anti")
    repeated = copies.filter("kept")
    if not repeated.isEmpty():
        single = single.unionByName(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return single.drop("_row")

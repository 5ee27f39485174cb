"""Hard negatives for contrastive training, by exact integer scores.

Anchors are compared with all vectors in two passes: the first finds each
anchor's best rows of its own label, the second the best rows of other labels
whose scores lie in a window below each of these.  Tasks multiply tiles of
anchors and candidates and keep only the best few per anchor, so what is
shuffled doesn't depend on how many rows a task has read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.llm.ordering import number_rows
from tabsight.session import materialize

ANCHORS = 8192          # anchors sent to all tasks at once
CANDIDATES = 4096       # candidates per tile
LEAF = 32               # sides up to this are multiplied directly
NONE = np.iinfo(np.int64).min

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Strassen's product of two int64 matrices: seven products of halves
    instead of eight, with odd sides padded by zeros."""
    # Sums of halves at most double the entries on each of the levels.
    levels = max(int(np.ceil(np.log2(max(min(*a.shape, b.shape[1]), 1) / LEAF))), 0)
    bound = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1] * 4 ** levels
    if bound >= 1 << 50:
        raise OverflowError("the vectors' components are too large for exact scores")

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n, k, m = *a.shape, b.shape[1]
        if min(n, k, m) <= LEAF:
            # Doubles hold whole numbers of this size exactly, and multiply faster.
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
        a = np.pad(a, ((0, n % 2), (0, k % 2)))
        b = np.pad(b, ((0, k % 2), (0, m % 2)))
        (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
        (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
        p1 = product(a11 + a22, b11 + b22)
        p2 = product(a21 + a22, b11)
        p3 = product(a11, b12 - b22)
        p4 = product(a22, b21 - b11)
        p5 = product(a11 + a12, b22)
        p6 = product(a21 - a11, b11 + b12)
        p7 = product(a12 - a22, b21 + b22)
        return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]

    return product(a, b)


class Best:
    """For each of ``n`` lists, its ``k`` best (score, id): higher scores first,
    then smaller ids.  Lists of different tiles and tasks can be merged."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), NONE)
        self.ids = np.zeros((n, k), np.int64)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile's scores into the given lists: one row per list, one
        column per id, ids ascending, NONE where a row takes no part."""
        n = scores.shape[1]
        # One number orders by score and then by place, so ties cost nothing.
        keys = np.where(scores == NONE, NONE, scores * n + np.arange(n)[::-1])
        if n > self.k:
            keys = np.partition(keys, n - self.k, axis=1)[:, n - self.k:]
        score, place = np.divmod(keys, n)
        score = np.concatenate([self.scores[lists], np.where(keys == NONE, NONE, score)], axis=1)
        found = np.concatenate([self.ids[lists], ids[n - 1 - place]], axis=1)
        order = np.lexsort((found, -np.maximum(score, NONE + 1)), axis=1)[:, :self.k]
        self.scores[lists] = np.take_along_axis(score, order, 1)
        self.ids[lists] = np.take_along_axis(found, order, 1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, id, score) of all entries."""
        where, place = np.nonzero(self.scores != NONE)
        return where, self.ids[where, place], self.scores[where, place]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; short ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _tiles(batches: Iterable[pa.RecordBatch], width: int
           ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids (ascending), labels and vectors of up to ``CANDIDATES`` rows.
    Components beyond ``width``, where all anchors have none, are left out."""
    for batch in batches:
        for first in range(0, batch.num_rows, CANDIDATES):
            part = batch.slice(first, CANDIDATES)
            ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
            order = np.argsort(ids, kind="stable")
            yield ids[order], labels[order], _matrix(part.column("vector"), width)[order, :width]


def _best_rows(found: DataFrame, lists: list[str], score: str, row: str, k: int) -> DataFrame:
    """Merge the tasks' lists and number their ``k`` best rows from 1."""
    order = Window.partitionBy(*lists).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int,
            window: tuple[int, int]) -> DataFrame:
    """The result for one block of anchors."""
    sc = rows.sparkSession.sparkContext
    ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    vectors = _matrix(anchors.column("vector").combine_chunks(), 0)
    width = vectors.shape[1]
    sent = sc.broadcast((ids, labels, vectors))

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sent.value
        best = Best(len(ids), positives)
        for others, kinds, tile in _tiles(batches, width):
            for kind in np.intersect1d(kinds, labels):
                mine, theirs = np.flatnonzero(labels == kind), np.flatnonzero(kinds == kind)
                scores = multiply(vectors[mine], tile[theirs].T)
                scores[ids[mine, None] == others[theirs]] = NONE
                best.add(mine, scores, others[theirs])
        where, found, scores = best.rows()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[where]), pa.array(found), pa.array(scores)],
            ["anchor_id", "positive_id", "positive_score"])

    near = _best_rows(rows.mapInArrow(same_label, "anchor_id long, positive_id long, positive_score long"),
                      ["anchor_id"], "positive_score", "positive_id", positives).toArrow()
    # Each pair of an anchor and a positive has a list of its own.
    pairs = [near.column(c).to_numpy() for c in ("anchor_id", "positive_id", "positive_score")]
    places = np.argsort(ids)
    anchor = places[np.searchsorted(ids[places], pairs[0])]
    rank = near.column("rank").to_numpy()
    sent_pairs = sc.broadcast((*pairs, anchor, rank))
    low, high = window

    def other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, labels, vectors = sent.value
        anchor_id, positive_id, positive_score, anchor, rank = sent_pairs.value
        best = Best(len(anchor), negatives)
        for others, kinds, tile in _tiles(batches, width):
            scores = multiply(vectors, tile.T)
            scores[labels[:, None] == kinds] = NONE
            for r in range(1, positives + 1):
                lists = np.flatnonzero(rank == r)
                limit, mine = positive_score[lists, None], scores[anchor[lists]]
                # Whole-number bounds of low * limit <= 100 * score <= high * limit.
                outside = (mine < -(-low * limit // 100)) | (mine > high * limit // 100)
                mine[outside] = NONE
                best.add(lists, mine, others)
        where, found, scores = best.rows()
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (anchor_id[where], positive_id[where], found, positive_score[where], scores)],
            ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    far = rows.mapInArrow(other_labels, "anchor_id long, positive_id long, negative_id long, "
                                        "positive_score long, negative_score long")
    return _best_rows(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)


def mine_negatives(rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same
    label, the best ``negatives`` rows of other labels whose scores are between
    ``window`` percent of the positive's score.

    ``rows`` has the columns id, label and vector.  A score is the inner
    product of the vectors' components, multiplied by ``scale`` and rounded
    down; short vectors count as if they ended in zeros.  Rows with a NULL id,
    label or vector and vectors with a component that is NULL or not finite
    take no part.  Equal scores go by the smaller id.  Rows with an anchor's
    own id are never its positives, and of anchors that share an id the one
    with the smallest label and vector counts; anchors with no positives or no
    rows in the window have no result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    chosen = is_anchor.alias("is_anchor")
    table = materialize(
        rows.select("id", "label", "vector", chosen).filter("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        .filter(finite).select(F.col("id").cast("long"), F.col("label").cast("long"), "is_anchor",
                               whole.alias("vector")), "vectors")
    anchors, n = number_rows(table.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                             .select("id", "row.*"), ["id"])
    vectors = table.drop("is_anchor")
    blocks = [materialize(_search(
        vectors, anchors.filter(F.col("row_number").between(first, first + ANCHORS - 1)).toArrow(),
        positives, negatives, window), "negatives") for first in range(0, n, ANCHORS)]
    if not blocks:
        return rows.sparkSession.createDataFrame([], RESULT)
    return reduce(DataFrame.unionByName, blocks).select(*(c.split()[0] for c in RESULT.split(", ")))


"""Linear text classifiers fitted on a bounded sample of labelled documents.

Tasks turn whole texts into the set of their words' hashes.  The most telling
words of the sample become features; the small fit runs in numpy, and the
model scores any number of documents in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.decontaminate import PLAIN
from tabsight.llm.texts import find_words, span_hashes, text_slices

FEATURES = 500


def word_sets(texts: pa.Array, stems: tuple[int, ...] = ()) -> Iterator[tuple[np.ndarray, int]]:
    """Distinct hashes of each text's words, and how many words it has.
    ``stems`` are lengths in bytes: words of at least that length also count
    by their beginnings, which compounds and inflected forms share."""
    for data, offsets in text_slices(texts):
        plain = PLAIN[data]
        words = find_words(plain, offsets)
        lengths, kinds = words.ends - words.starts, [words.hashes]
        for n in stems:
            # Words that are too short count by their whole selves again.
            begun = words.hashes.copy()
            long = lengths >= n
            begun[long] = ~span_hashes(plain, words.starts[long], np.full(long.sum(), n))
            kinds.append(begun)
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            yield np.unique(np.concatenate([k[a:b] for k in kinds])), int(b - a)


def labelled_sample(docs: DataFrame, labelled: DataFrame, most: int, text_column: str = "text",
                    id_column: str = "doc_id", stems: tuple[int, ...] = ()) -> tuple[list[np.ndarray], list]:
    """Word sets and label rows of at most ``most`` labelled documents, drawn
    and ordered by a hash of their ids.  Labels without a document are left out."""
    place = F.xxhash64(id_column)
    chosen = labelled.withColumn("_place", place).orderBy("_place", id_column).limit(most)
    rows = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
    names = [c for c in chosen.columns if c != id_column]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [w.view(np.int64) for w, _ in word_sets(batch.column(text_column), stems)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.list_(pa.int64())), *(batch.column(n) for n in names)],
                ["words", *names])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name in names)
    table = rows.mapInArrow(counted, f"words array<long>, {kinds}").toArrow().sort_by("_place")
    return ([w.values.to_numpy().view(np.uint64) for w in table.column("words")],
            table.select(names).to_pylist())


def telling_words(sets: list[np.ndarray], classes: np.ndarray, most: int = FEATURES) -> np.ndarray:
    """The words whose frequency differs most between the classes (one boolean
    column each) and all other documents, in ascending order."""
    if not sets:
        return np.zeros(0, np.uint64)
    words, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    everywhere = np.bincount(which, minlength=len(words))
    best = np.zeros(len(words))
    for member in classes.T:
        n = member.sum()
        if 0 < n < len(sets):
            inside = np.bincount(which, member[owner], len(words))
            p, q = (inside + .5) / (n + 1), (everywhere - inside + .5) / (len(sets) - n + 1)
            spread = np.sqrt(p * (1 - p) / n + q * (1 - q) / (len(sets) - n))
            best = np.maximum(best, np.abs(p - q) / spread)
    best[everywhere < 3] = 0
    chosen = np.argsort(-best, kind="stable")[:most]
    return np.sort(words[chosen[best[chosen] > 0]])


def presence(sets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """Which of the sorted ``words`` each set has, as a matrix of 0 and 1."""
    out = np.zeros((len(sets), len(words)), np.float32)
    for row, s in zip(out, sets):
        if len(words) and len(s):
            at = np.minimum(np.searchsorted(words, s), len(words) - 1)
            row[at[words[at] == s]] = 1
    return out


@dataclass
class Linear:
    """A logistic model: weights of the features, and a constant."""
    weights: np.ndarray
    constant: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.constant, -30, 30)))


def fit_logistic(features: np.ndarray, truth: np.ndarray, penalty: float = 1e-3,
                 tolerance: float = 1e-4) -> Linear:
    """Regularised logistic regression by Newton steps, each no longer than it
    improves the fit."""
    n, k = features.shape
    share = (truth.sum() + .5) / (n + 1)
    start = Linear(np.zeros(k, np.float32), float(np.log(share / (1 - share))))
    if not n or truth.all() or not truth.any():
        return start
    x = np.column_stack([features, np.ones(n, np.float32)]).astype(np.float32)
    ridge = np.append(np.full(k, penalty * n), 1e-6 * n)
    w = np.append(start.weights, start.constant).astype(float)

    def loss(w: np.ndarray) -> float:
        z = x @ w.astype(np.float32)
        return float((np.logaddexp(0, z) - truth * z).sum() + ridge @ (w * w) / 2)

    now = loss(w)
    while True:
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30)))
        slope = x.T @ (p - truth) + ridge * w
        bend = (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        size = 1.0
        while size > 1e-3 and loss(w - size * step) > now:
            size /= 2
        w, before, now = w - size * step, now, loss(w - size * step)
        if before - now <= tolerance * n * 0.01:
            return Linear(w[:-1].astype(np.float32), float(w[-1]))

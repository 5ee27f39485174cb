"""Mix documents so that domains get set shares of all tokens.

A document may belong to several domains in part: a classifier fitted on
labelled documents gives the probability of each domain.  Every document gets
a rate, how often it is used.  Projected gradient steps find rates, none below
a least rate, for which the expected tokens of every domain meet its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.llm.classifier import (fit_logistic, labelled_sample, presence, telling_words,
                                     word_sets)

# Labelled documents that the domain classifier is fitted on at most.
SAMPLE = 4000


def add_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], *,
                most: int = SAMPLE, text_column: str = "text", into: str = "membership",
                **columns) -> DataFrame:
    """Add the struct column ``into``: ``tokens``, the words of the whole
    text, and ``domains``, the probability of each domain, which sum to 1.

    ``labelled`` has the document id and a column ``domain``.  NULL and empty
    texts have no tokens."""
    sets, rows = labelled_sample(docs, labelled, most, text_column, **columns)
    truth = np.array([[r["domain"] == d for d in domains] for r in rows]).reshape(-1, len(domains))
    words = telling_words(sets, truth)
    features = presence(sets, words)
    models = [fit_logistic(features, t) for t in truth.T]

    def judged(texts: pa.Array) -> pa.Array:
        found, tokens, sets = [np.zeros((0, len(domains)))], [], []
        for words_of, n in word_sets(texts):
            tokens.append(n)
            sets.append(words_of)
        for i in range(0, len(sets), 1000):
            x = presence(sets[i:i + 1000], words)
            p = np.column_stack([m(x) for m in models])
            found.append(p / p.sum(1, keepdims=True))
        bounds = np.arange(len(tokens) + 1, dtype=np.int32) * len(domains)
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.int64()),
             pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found).ravel()))],
            ["tokens", "domains"])

    kind = T.StructType([T.StructField("tokens", T.LongType()),
                         T.StructField("domains", T.ArrayType(T.DoubleType()))])
    return docs.withColumn(into, F.arrow_udf(judged, kind).asNondeterministic()(F.col(text_column)))


def _rates(domains: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates after the given steps.  They follow from a document's own domains,
    so no job has to store or shuffle them."""
    rates = np.full(len(domains), max(1.0, least))
    for step in steps:
        rates = np.maximum(least, rates - domains @ step)
    return rates


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(members: DataFrame, shares: list[float], *, total: float | None = None,
              least: float = 0.0, tolerance: float = 1e-3,
              membership: str = "membership") -> tuple[Column, np.ndarray]:
    """The rate of each row, as an expression over ``membership``, and the
    domains' expected tokens over their targets.

    ``shares`` are the target shares and sum to 1; ``total`` is the number of
    tokens to reach, by default the smallest for which no domain must shrink
    below the ``least`` rate.  Each step is one pass over (tokens, domains)
    that returns a few sums.  A domain that no document belongs to can't be
    filled; the steps end when they no longer change anything.
    """
    width, goal = len(shares), np.array(shares)
    table = members.select(f"{membership}.tokens", f"{membership}.domains")

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                p = _matrix(batch.column(1), width)
                used = batch.column(0).to_numpy() * _rates(p, steps, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(width)), pa.array(used @ p)], ["domain", "tokens"])
        rows = table.mapInArrow(summed, "domain long, tokens double").groupBy("domain").sum("tokens").collect()
        out = np.zeros(width)
        for domain, tokens in rows:
            out[domain] = tokens
        return out

    steps: list[np.ndarray] = []
    have = totals(steps)
    if total is None:
        total = float((have * max(least, 1e-9) / goal).max()) if least else float(have.sum())
    target = np.maximum(total * goal, 1.0)
    pace = 1 / max(float((have / target).max()), 1e-9)
    off = have / target - 1
    while have.sum() and np.abs(off).max() > tolerance:
        steps.append(pace * off)
        before, off = off, totals(steps) / target - 1
        if np.abs(off - before).max() < tolerance / 100:
            break

    rate = F.arrow_udf(lambda lists: pa.array(_rates(_matrix(lists, width), steps, least)), T.DoubleType())
    return rate(F.col(f"{membership}.domains")), off + 1


def mix(docs: DataFrame, members: DataFrame, rate: Column, id_column: str = "doc_id") -> DataFrame:
    """Repeat every row of ``members`` as its rate says, with the columns of
    ``docs``: the whole part always, the rest by a stable draw on its id."""
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(rate + draw).cast("int")
    return (members.withColumn("_copies", copies).filter("_copies > 0")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))

"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the text's
words, their beginnings and the probabilities of the categories before it.  While fitting, those
come from models that haven't seen the document (out-of-fold predictions), so
later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.llm.classifier import (Linear, fit_logistic, labelled_sample, presence,
                                     telling_words, word_sets)

# Labelled documents that a chain is fitted on at most.
SAMPLE = 4000
FOLDS = 4
# Lengths in bytes of the beginnings of words that count as features.
STEMS = (4, 5)
PENALTY = 1e-4


@dataclass
class Chain:
    categories: list[str]
    words: np.ndarray           # hashes of the words that count as features
    models: list[Linear]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        for model in self.models:
            features = np.column_stack([features, model(features)])
        return features[:, len(self.words):]


def graver(sets: list[np.ndarray], found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The toxic documents of which toxic terms make up more than of half of
    the others.  ``found`` tells which telling words each set has; those more
    frequent in toxic documents are toxic terms, so no language needs a list."""
    if not 0 < toxic.sum() < len(toxic):
        return np.zeros(len(toxic), bool)
    terms = found[:, found[toxic].mean(0) > found[~toxic].mean(0)].sum(1)
    share = terms / np.maximum([len(s) for s in sets], 1)
    return toxic & (share > np.median(share[toxic]))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], *,
              severe: str | None = None, most: int = SAMPLE, **columns) -> Chain:
    """Fit the chain in the order of ``categories``, boolean columns of
    ``labels`` beside the document id.  NULL labels count as false.  ``severe``
    names one more category: the graver documents of the last one."""
    sets, rows = labelled_sample(docs, labels, most, stems=STEMS, **columns)
    truth = np.array([[bool(r[c]) for c in categories] for r in rows], bool).reshape(len(sets), len(categories))
    words = telling_words(sets, truth)
    features, models = presence(sets, words), []
    if severe:
        truth = np.column_stack([truth, graver(sets, features, truth[:, -1])])
        categories = [*categories, severe]
    fold = np.arange(len(sets)) % FOLDS
    for k in range(len(categories)):
        models.append(fit_logistic(features, truth[:, k], PENALTY))
        if k < len(categories) - 1:
            unseen = np.zeros(len(sets), np.float32)
            for f in range(FOLDS):
                unseen[fold == f] = fit_logistic(features[fold != f], truth[fold != f, k], PENALTY)(
                    features[fold == f])
            features = np.column_stack([features, unseen])
    return Chain(categories, words, models)


def score_toxicity(docs: DataFrame, chain: Chain, text_column: str = "text") -> DataFrame:
    """Add the struct column ``toxicity``: each category's probability for the
    whole text.  NULL and empty texts get the probabilities of a text without
    any telling word.  An existing column ``toxicity`` is replaced."""
    kind = T.StructType([T.StructField(c, T.DoubleType()) for c in chain.categories])

    def scored(texts: pa.Array) -> pa.Array:
        sets = [s for s, _ in word_sets(texts, STEMS)]
        found = np.concatenate([chain.probabilities(presence(sets[i:i + 1000], chain.words))
                                for i in range(0, len(sets), 1000)] or
                               [np.zeros((0, len(chain.categories)))])
        return pa.StructArray.from_arrays([pa.array(c.astype(float)) for c in found.T], chain.categories)

    return docs.withColumn("toxicity", F.arrow_udf(scored, kind).asNondeterministic()(F.col(text_column)))

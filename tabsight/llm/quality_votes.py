"""Quality filter that weighs rules by how accurate they prove to be.

Each rule looks at one property of a text and votes good, bad or abstains.
Nobody labels documents: expectation-maximisation finds the rule accuracies
and the share of good documents that best explain how the votes agree.  A
document stays when its posterior probability of being good is high enough.
The corpus is reduced to one count per combination of votes, so fitting takes
the same time for any number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.llm.texts import find_words, mixed, per_text, text_slices

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_capitals", "n_lines"]


def _table(test) -> np.ndarray:
    return np.array([test(i) for i in range(256)])


_SYMBOL = _table(lambda b: chr(b) in "#*$%&|<>")
_CHAR = _table(lambda b: b & 0xC0 != 0x80)          # first byte of a code point
_CAPITAL = _table(lambda b: 65 <= b <= 90)
_LETTER = _table(lambda b: 65 <= b <= 90 or 97 <= b <= 122)


def _repeated_words(words, texts: int) -> np.ndarray:
    """Words of each text that lie in a 3-word run found twice or more in it."""
    runs, at, before = words.grams(3)
    runs = runs + mixed(np.repeat(np.arange(texts, dtype=np.uint64), np.diff(before)))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    marked = np.zeros(len(words.hashes), bool)
    for k in range(3):
        marked[at[twice] + k] = True
    return per_text(marked, words.offsets)


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    parts = []
    for data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        n = len(offsets) - 1
        starts = _CHAR[data]
        inside = np.zeros(len(data) + 1, np.int64)
        inside[words.starts] += 1
        inside[words.ends] -= 1
        raw = data.tobytes()
        lines = [[x for x in raw[a:b].split(b"\n") if x.strip()]
                 for a, b in zip(offsets[:-1], offsets[1:])]
        parts.append([
            np.diff(words.offsets),
            per_text(starts & (np.cumsum(inside[:-1]) > 0), offsets),
            per_text(_SYMBOL[data], offsets),
            np.array([len(x) - len(set(x)) for x in lines], np.int64),
            _repeated_words(words, n),
            per_text(_LETTER[data], offsets),
            per_text(_CAPITAL[data], offsets),
            np.array([len(x) for x in lines], np.int64)])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[i] for p in parts]) if parts else [], pa.int64())
         for i in range(len(MEASURES))], MEASURES)


def measure_texts(docs: DataFrame, text_column: str = "text", into: str = "measures") -> DataFrame:
    """Add the counts in ``MEASURES`` for every whole text, in a struct column
    called ``into``; NULL has no words."""
    return docs.withColumn(into, _measure.asNondeterministic()(F.col(text_column)))


# Each rule's value, from where on it is bad, and the range in which it speaks
# for the text.  Elsewhere, as when a rule's own fault is merely absent, the
# rule abstains.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.10, None),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.30, None),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.40, None),
    "capitals": ("n_capitals / greatest(n_letters, 1)", 0.40, (0.002, 0.08)),
    "long_words": ("word_chars / greatest(n_words, 1)", 14.0, (3.5, 7.0)),
    "short_words": ("n_words / greatest(word_chars, 1)", 0.50, None),
    "brevity": ("50 / greatest(n_words, 1)", 1.01, (0.0, 0.5)),
}

# A rule's bounds are set so that at most this share of good documents breaks
# them.  It keeps a frequent kind of junk from passing for good style.
FALSE_ALARMS = 0.005


def votes(measures: str = "measures") -> Column:
    """Each rule's vote as an array: 1 good, -1 bad, 0 no opinion."""
    def one(value: str, bad: float, good: tuple | None) -> Column:
        for m in MEASURES:
            value = value.replace(m, f"{measures}.{m}")
        praise = f"WHEN {value} BETWEEN {good[0]} AND {good[1]} THEN 1" if good else ""
        return F.expr(f"CASE WHEN {measures}.n_words = 0 OR {value} >= {bad} THEN -1"
                      f" {praise} ELSE 0 END")
    return F.array(*(one(*rule) for rule in RULES.values()))


@dataclass
class VoteModel:
    """Share of good documents, and for each rule the chance of each vote
    (bad, none, good) on bad and on good documents."""
    good: float
    chances: np.ndarray         # rule x (bad, good document) x vote

    def posterior(self, column: Column) -> Column:
        """Probability that the document with this array of votes is good."""
        odds = F.lit(float(np.log(self.good / (1 - self.good))))
        weights = np.log(self.chances[:, 1] / self.chances[:, 0])
        for rule, w in enumerate(weights):
            vote = column[rule]
            odds = odds + (F.when(vote < 0, float(w[0])).when(vote > 0, float(w[2]))
                           .otherwise(float(w[1])))
        return 1 / (1 + F.exp(-odds))


def fit_votes(voted: DataFrame, column: str = "votes", tolerance: float = 1e-9) -> VoteModel:
    """Fit the model to the votes of all rows, without labels.

    Documents are counted per combination of votes; there are at most 3 to
    the power of the number of rules of those.  An empty table gives rules
    that are right four times out of five.
    """
    counted = voted.groupBy(column).count().collect()
    rules = len(RULES)
    # Start from, and lean towards, rules that are right more often than not.
    belief = np.tile(np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]]), (rules, 1, 1))
    model = VoteModel(0.8, belief / belief.sum(2, keepdims=True))
    if not counted:
        return model
    pattern = np.array([r[column] for r in counted]) + 1
    count = np.array([r["count"] for r in counted], float)
    seen = np.eye(3)[pattern]                   # combination x rule x vote
    last = -np.inf
    while True:
        like = np.einsum("prv,rdv->pd", seen, np.log(model.chances))
        like += np.log([1 - model.good, model.good])
        top = like.max(1, keepdims=True)
        total = np.exp(like - top).sum(1, keepdims=True)
        share = np.exp(like - top) / total
        fit = float(count @ (top + np.log(total))[:, 0]) / count.sum()
        if abs(fit - last) < tolerance:
            return model
        last = fit
        mass = np.einsum("p,pd,prv->rdv", count, share, seen) + belief
        good = (count @ share[:, 1] + 8) / (count.sum() + 10)
        chances = mass / mass.sum(2, keepdims=True)
        chances[:, 1, 0] = np.minimum(chances[:, 1, 0], FALSE_ALARMS)
        model = VoteModel(good, chances / chances.sum(2, keepdims=True))


def base_failed(measures: str = "measures") -> Column:
    """Too short to judge, or mostly repetition."""
    return F.expr(f"{measures}.n_words < 50"
                  f" OR 100 * {measures}.n_repeat_words > 50 * {measures}.n_words")


def verdict(model: VoteModel, least: float = 0.5, measures: str = "measures") -> Column:
    """Whether a row with ``measures`` stays."""
    return ~base_failed(measures) & (model.posterior(votes(measures)) >= least)


def keep_good(docs: DataFrame, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that the weighted rules find good, with their columns.

    Texts are measured once to fit the model and once to apply it: reading
    them twice costs less than storing or shuffling them.  NULL, empty and
    very short texts go; repeated rows stay or go together.
    """
    model = fit_votes(measure_texts(docs.select(text_column), text_column)
                      .select(votes().alias("votes")))
    return (measure_texts(docs, text_column, "_measures")
            .filter(verdict(model, least, "_measures")).drop("_measures"))

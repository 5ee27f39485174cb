"""Frequent itemsets, association rules and frequent-item estimates.

Mining uses MLlib's parallel FP-growth: item counts are aggregated first,
then conditional FP-trees are grown per item group on the executors, so the
transactions are never gathered in one place.  Rules are derived with joins
over the itemset table.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.session import materialize


def frequent_itemsets(transactions: DataFrame, items: str = "items",
                      min_support: float = 0.1) -> DataFrame:
    """Every itemset contained in at least ``ceil(min_support * n)``
    transactions (n counts every row, empty ones too).  Items inside a row
    are deduplicated first.  Returns ``items`` (sorted ascending), ``freq``."""
    from pyspark.ml.fpm import FPGrowth
    data = transactions.select(
        F.array_distinct(F.filter(F.col(items), lambda x: x.isNotNull()))
        .alias("items"))
    # Mine in item groups spread over the cluster's cores rather than as
    # many groups as the input happens to have partitions.
    groups = 2 * transactions.sparkSession.sparkContext.defaultParallelism
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0,
                     numPartitions=groups).fit(data)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def top_itemsets(itemsets: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent itemsets, ties by items ascending."""
    return itemsets.orderBy(F.desc("freq"), F.asc("items")).limit(n)


def association_rules(itemsets: DataFrame, n_transactions: int,
                      min_confidence: float = 0.5) -> DataFrame:
    """Rules with one consequent from a complete set of frequent itemsets.

    For every itemset S (two items or more) and item x of S: antecedent =
    S without x, consequent = [x], confidence = freq(S)/freq(antecedent),
    lift = confidence / (freq([x]) / n), support = freq(S) / n.  Rules below
    ``min_confidence`` are dropped."""
    n = float(n_transactions)
    big = (itemsets.where(F.size("items") >= 2)
           .select("items", F.col("freq").alias("f_s"),
                   F.explode("items").alias("x"))
           .select(F.array_sort(F.array_except("items", F.array("x"))).alias("antecedent"),
                   F.array("x").alias("consequent"), "f_s"))
    ante = itemsets.select(F.col("items").alias("antecedent"),
                           F.col("freq").alias("f_a"))
    single = itemsets.where(F.size("items") == 1).select(
        F.col("items").alias("consequent"), F.col("freq").alias("f_c"))
    rules = (big.join(ante, "antecedent").join(single, "consequent")
             .select("antecedent", "consequent",
                     (F.col("f_s") / F.col("f_a")).alias("confidence"),
                     F.col("f_c"), F.col("f_s")))
    return (rules.where(F.col("confidence") >= F.lit(min_confidence))
            .select("antecedent", "consequent", "confidence",
                    (F.col("confidence") / (F.col("f_c") / F.lit(n))).alias("lift"),
                    (F.col("f_s") / F.lit(n)).alias("support")))


def sample_fraction_for(n_rows: int, error: float, failure: float = 1e-9,
                        candidates: int = 1 << 20) -> float:
    """Bernoulli sampling fraction whose support estimates are all within
    ``error`` (absolute) with probability 1 - ``failure``, by Hoeffding's
    bound with a union over up to ``candidates`` itemsets."""
    if n_rows <= 0:
        return 1.0
    need = math.log(2.0 * candidates / failure) / (2.0 * error * error)
    return min(1.0, 1.2 * need / n_rows)


def sampled_itemsets(transactions: DataFrame, items: str = "items",
                     min_support: float = 0.1, error: float = 0.02,
                     seed: int = 7) -> DataFrame:
    """Frequent itemsets estimated from a uniform random sample.

    The sample is large enough that every support estimate is within
    ``error`` of the truth with overwhelming probability; an itemset is
    reported when its estimated support reaches ``min_support``.  Returns
    ``items`` (sorted) and ``support_est``."""
    n = transactions.count()
    fraction = sample_fraction_for(n, error)
    sample = transactions if fraction >= 1.0 else \
        transactions.sample(withReplacement=False, fraction=fraction, seed=seed)
    sample = sample.select(items)
    m = sample.count()
    if m == 0:
        return transactions.sparkSession.createDataFrame(
            [], "items array<string>, support_est double")
    found = frequent_itemsets(sample, items, min_support)
    return found.select("items", (F.col("freq") / F.lit(float(m)))
                        .alias("support_est"))


def _misra_gries_partition(k: int):
    """Per partition: a Misra-Gries summary with ``k`` counters, merged batch
    by batch (counts add, then every counter drops by the (k+1)-th largest),
    plus the number of elements seen."""
    def run(batches):
        counts = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch["item"]
            seen += len(values)
            vc = values.value_counts()
            counts = counts.add(vc, fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"item": counts.index.astype(object),
                            "count": counts.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [seen]})],
                        ignore_index=True)
    return run


def frequent_items(elements: DataFrame, item: str = "item",
                   report_fraction: float = 0.01,
                   error_fraction: float = 0.001) -> DataFrame:
    """Items estimated to make up at least ``report_fraction`` of all
    elements, in one pass with bounded memory.

    Each partition keeps a Misra-Gries summary of ``ceil(1/error_fraction)``
    counters; summaries are added up by item.  Every estimate undercounts
    by at most ``error_fraction * n``.  An item is reported when its
    estimate reaches ``(report_fraction - error_fraction) * n``, so every
    item at ``report_fraction`` or above is reported and none below
    ``report_fraction - 2 * error_fraction``.  Returns ``item, count_est``."""
    k = int(math.ceil(1.0 / error_fraction))
    summaries = (elements.select(F.col(item).alias("item"))
                 .where(F.col("item").isNotNull())
                 .mapInPandas(_misra_gries_partition(k), "item string, count bigint"))
    totals = materialize(summaries.groupBy("item").agg(F.sum("count").alias("count_est")),
                         "item-summaries")
    n = totals.where(F.col("item").isNull()).agg(F.sum("count_est")).first()[0] or 0
    floor = (report_fraction - error_fraction) * n
    return (totals.where(F.col("item").isNotNull()
                         & (F.col("count_est") >= F.lit(floor)))
            .select("item", "count_est"))

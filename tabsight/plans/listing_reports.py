"""Reports over an uploaded dataset: the property-listings table.

These are the service's analyses (profiling, data preparation, models and
itemset mining) run on one typed dataset of the kind users upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.text import grouping_key
from tabsight.operators import itemsets, models, prep, profile
from tabsight.operators.versions import latest_versions
from tabsight.session import materialize, output_dir
from tabsight.sinks.results import upsert_table
from tabsight.sources.tables import read_table

# Columns the listing analyses use.
ITEM_COLUMNS = ["city", "property_type", "energy_class", "has_garage"]
CLUSTER_COLUMNS = ["lat", "lon"]
REGRESSION_TARGET = "price"
REGRESSION_FEATURES = ["area_m2", "rooms"]
FEATURE_MATRIX_COLUMNS = ["area_m2", "rooms", "year_built"]
TREE_FEATURES = ["area_m2", "rooms", "year_built"]
MIN_SUPPORT = 0.1
MIN_CONFIDENCE = 0.5


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and top-level columns of the dataset."""
    return profile.table_shape(listings(spark, data_dir))


def null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's NULL share, 0-100."""
    return profile.null_percentages(listings(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, max of every numeric column."""
    return profile.summary_stats(listings(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, type names and which are numeric features."""
    return profile.column_types(listings(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    return profile.distinct_counts(listings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values per column (one sketch pass)."""
    return profile.approx_distinct_counts(listings(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every int, bigint and double column."""
    return profile.approx_quantiles(listings(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete rows every model job starts from."""
    return prep.drop_incomplete(listings(spark, data_dir))


def profile_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised city: rows, price mean and spread, mean area and the
    share of rows without a usable price."""
    df = listings(spark, data_dir)
    price_ok = F.col("price").isNotNull() & ~F.isnan("price")
    area_ok = F.col("area_m2").isNotNull() & ~F.isnan("area_m2")
    # Aggregate per raw spelling first: the normalising UDF then runs once
    # per distinct spelling instead of once per row.  Spellings are merged
    # with the pairwise variance combination, which stays accurate.
    price = F.when(price_ok, F.col("price"))
    raw = df.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(price).alias("n"), F.avg(price).alias("m"),
        (F.var_pop(price) * F.count(price)).alias("m2"),
        F.count(F.when(area_ok, F.col("area_m2"))).alias("na"),
        F.sum(F.when(area_ok, F.col("area_m2"))).alias("sa"))
    keyed = raw.withColumn("key", grouping_key(F.col("city")))
    n_i, m_i = F.col("n"), F.col("m")
    g = keyed.groupBy("key").agg(
        F.sum("rows").alias("rows"), F.sum(n_i).alias("n"),
        F.sum(F.when(n_i > 0, n_i * m_i)).alias("s"),
        F.sum(F.when(n_i > 0, n_i * m_i * m_i)).alias("sq"),
        F.sum("m2").alias("m2"), F.sum("na").alias("na"), F.sum("sa").alias("sa"))
    n = F.col("n")
    mean = F.when(n > 0, F.col("s") / n)
    m2 = F.col("m2") + F.col("sq") - n * mean * mean
    var = F.when(n >= 2, F.greatest(F.lit(0.0), m2 / (n - 1)))
    return g.select(F.col("key").alias("city"), F.col("rows").cast("bigint").alias("rows"),
                    mean.alias("price_mean"), F.sqrt(var).alias("price_stddev"),
                    F.when(F.col("na") > 0, F.col("sa") / F.col("na")).alias("area_mean"),
                    (F.lit(100.0) * (F.col("rows") - n) / F.col("rows"))
                    .alias("price_null_pct"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with area, rooms and year built packed in order."""
    rows = prep.drop_incomplete(listings(spark, data_dir))
    return rows.select("listing_id", "updated_at",
                       prep.feature_array(FEATURE_MATRIX_COLUMNS).alias("feature_vector"))


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows as transactions of column-value items."""
    rows = prep.drop_incomplete(listings(spark, data_dir))
    return prep.encode_items(rows, ITEM_COLUMNS, keep=["listing_id", "updated_at"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's side of the stable 80/20 split by listing key."""
    df = listings(spark, data_dir)
    return df.select("listing_id", "updated_at",
                     prep.split_side(F.col("listing_id")).alias("side"))


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prep.drop_incomplete(listings(spark, data_dir))
    return prep.encode_items(rows, ITEM_COLUMNS)


def frequent_itemsets_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every itemset in at least 10% of complete rows."""
    return itemsets.frequent_itemsets(_transactions(spark, data_dir),
                                      min_support=MIN_SUPPORT)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-consequent rules with confidence >= 0.5 over complete rows."""
    tx = _transactions(spark, data_dir)
    n = tx.count()
    found = itemsets.frequent_itemsets(tx, min_support=MIN_SUPPORT)
    return itemsets.association_rules(found, n, MIN_CONFIDENCE)


def _amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    df = listings(spark, data_dir)
    return df.where(F.col("features").isNotNull()).select(
        F.col("features").alias("items"))


def amenity_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenity sets in at least 10% of the listings' feature lists."""
    return itemsets.frequent_itemsets(_amenities(spark, data_dir),
                                      min_support=MIN_SUPPORT)


def amenity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenity rules with one consequent and confidence >= 0.5."""
    tx = _amenities(spark, data_dir)
    n = tx.count()
    found = itemsets.frequent_itemsets(tx, min_support=MIN_SUPPORT)
    return itemsets.association_rules(found, n, MIN_CONFIDENCE)


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent amenity sets estimated from a random sample."""
    return itemsets.sampled_itemsets(_amenities(spark, data_dir),
                                     min_support=MIN_SUPPORT, error=0.02)


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most common amenities from one bounded-memory pass."""
    df = listings(spark, data_dir)
    elements = df.select(F.explode("features").alias("item"))
    return itemsets.frequent_items(elements, "item", report_fraction=0.01,
                                   error_fraction=0.001)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete listing with its nearest centre and the distance."""
    df = listings(spark, data_dir)
    centres = models.kmeans_centres(df, CLUSTER_COLUMNS, k=3, seed=1)
    rows = prep.drop_incomplete(df)
    return models.assign_clusters(rows, CLUSTER_COLUMNS, centres,
                                  keep=["listing_id", "updated_at", "lat", "lon"])


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres, sizes and cost for every k from 2 to 10."""
    df = listings(spark, data_dir)
    rows = prep.drop_incomplete(df).select(*CLUSTER_COLUMNS).persist()
    try:
        parts = []
        for k in range(2, 11):
            centres = models.kmeans_centres(rows, CLUSTER_COLUMNS, k=k, seed=1)
            parts.append([(k, *r) for r in centres.collect()])
    finally:
        rows.unpersist()
    flat = [row for part in parts for row in part]
    return spark.createDataFrame(
        flat, "k int, cluster_id int, lat double, lon double, size bigint, cost double")


def linear_regression_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares price model per normalised city."""
    rows = prep.drop_incomplete(listings(spark, data_dir))
    features = tuple(REGRESSION_FEATURES)
    # Moments per raw spelling first (JVM, map-side), so the normalising UDF
    # runs once per distinct spelling; spellings of one city are merged.
    raw = models.group_moments(rows, F.col("city"), REGRESSION_TARGET, features)
    merged = models.merge_moments(raw, grouping_key(F.col("group")))
    fitted = models.least_squares_from_moments(merged, features)
    return fitted.select(F.col("group").alias("city"), "feature", "coefficient",
                         "intercept", "rows")


def tree_predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out complete listing scored by the depth-3 tree fitted on
    the training side of the keyed split."""
    rows = prep.drop_incomplete(listings(spark, data_dir))
    train, test = prep.keyed_split(rows, "listing_id")
    model = models.fit_tree(train, REGRESSION_TARGET, TREE_FEATURES, max_depth=3)
    return models.predict_tree(model, test, TREE_FEATURES, REGRESSION_TARGET,
                               keep=["listing_id", "updated_at"])


def price_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the linear model and the depth-3 tree predict held-out prices."""
    columns = ["listing_id", REGRESSION_TARGET, *REGRESSION_FEATURES]
    rows = materialize(prep.drop_incomplete(listings(spark, data_dir)).select(*columns), "complete-listings")
    train, test = prep.keyed_split(rows, "listing_id")
    return models.compare_regressions(train, test, REGRESSION_TARGET, REGRESSION_FEATURES)


def listing_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every listing with its version count.  The newest
    versions are merged into the kept table of listings, where the newer of two
    versions wins."""
    newest = materialize(latest_versions(listings(spark, data_dir), "listing_id", "updated_at"), "latest-versions")
    upsert_table(spark, output_dir(spark, "listings"), newest.drop("versions"), ["listing_id"], ["updated_at"])
    return newest

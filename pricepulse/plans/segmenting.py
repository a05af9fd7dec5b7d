"""Segment jobs: scaled district features, rule and k-means district
segments, silhouettes and profiles, exact samples and sale segments.

Stored outputs (the labelled sample) go under the session's work folder,
keyed by the data folder they derive from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.functions.sampling import exact_sample
from pricepulse.operators import segments, valuation
from pricepulse.plans import jobs
from pricepulse.session import dataset_key, ensure_checkpoint_dir, state_path

DISTRICT_MIN_SALES = 500
DISTRICT_K = [3, 4, 5, 6, 7, 8]
SALE_K = [4, 5, 6, 7, 8, 10]
SAMPLE_COLUMNS = [
    "transaction_id", "price", "log_price", "property_type", "is_new_build", "duration",
    "is_freehold", "district", "county",
]
Z_COLUMNS = [f"z_{c}" for c in segments.DISTRICT_FEATURES]


def _features(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES) -> DataFrame:
    return jobs.district_features(spark, data_dir, min_sales)


def district_features_scaled(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES):
    """The eleven numeric district features as z-scores."""
    return segments.standardize(_features(spark, data_dir, min_sales), segments.DISTRICT_FEATURES, ["county", "district"])


def district_rule_segments(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES):
    """The district features, with districts cut into median-price terciles."""
    return segments.price_tiles(_features(spark, data_dir, min_sales))


def segment_trends(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES):
    """Yearly volume, share, revenue, prices and growth of each tercile segment."""
    return valuation.segment_trends(jobs.valid(spark, data_dir), district_rule_segments(spark, data_dir, min_sales))


def district_silhouette(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES):
    """Exact Euclidean silhouette of the tercile segments on the z-scores."""
    tiled = segments.price_tiles(_features(spark, data_dir, min_sales))
    points = segments.standardize(tiled, segments.DISTRICT_FEATURES, ["county", "district", "district_segment"])
    return segments.silhouette(points, "district_segment", Z_COLUMNS)


def district_segment_profiles(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES):
    """Per tercile segment: districts and plain means of its features."""
    return segments.district_segment_profiles(district_rule_segments(spark, data_dir, min_sales))


def segment_headlines(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES):
    """Largest tercile segment and the one richest in new builds."""
    return segments.segment_headlines(district_segment_profiles(spark, data_dir, min_sales))


def segment_districts(spark, data_dir, segment: int | None = None, k: int = 300,
                      min_sales: int = DISTRICT_MIN_SALES):
    """Districts of one tercile segment (all by default), busiest first."""
    return segments.segment_districts(district_rule_segments(spark, data_dir, min_sales), segment, k)


def segment_profiles(spark, data_dir):
    """Sale segments by the two flags: size, prices and rates."""
    return segments.sale_segment_profiles(segments.flag_segments(jobs.model_dataset(spark, data_dir)))


def transaction_sample(spark, data_dir, n: int = 500_000, seed: int = 42):
    """Exactly min(n, rows) modelling rows, repeatable for the seed."""
    return exact_sample(jobs.model_dataset(spark, data_dir).select(*SAMPLE_COLUMNS), n, seed)


def segment_sample(spark, data_dir, n: int = 20_000, seed: int = 42):
    """A labelled sample of flag-segmented sales, written as Parquet and
    read back from there."""
    rows = segments.flag_segments(jobs.model_dataset(spark, data_dir)).select(
        "date_of_transfer", "price", "property_type", "is_new_build", "duration", "district", "county",
        "segment_id",
    )
    path = state_path(spark, "derived", dataset_key(data_dir), "segment_sample")
    exact_sample(rows, n, seed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _district_selection(spark, features: DataFrame, restarts: int = 20):
    # A checkpoint, unlike a cache, holds the few districts in few partitions.
    ensure_checkpoint_dir(spark)
    features = features.checkpoint()
    vectors = segments.district_vectors(segments.standardize(features, segments.DISTRICT_FEATURES, features.columns))
    table, model = segments.select_k(spark, vectors, DISTRICT_K, restarts=restarts, exact_features=Z_COLUMNS)
    return vectors, table, model


def select_segment_count(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES):
    """Candidate district k with their best restart, silhouette and the
    chosen one marked."""
    _, table, _ = _district_selection(spark, _features(spark, data_dir, min_sales))
    return table


def label_districts(spark: SparkSession, features: DataFrame) -> DataFrame:
    """The district feature rows with their k-means segment and the k
    chosen by silhouette."""
    vectors, table, model = _district_selection(spark, features)
    if model is None:
        return features.select(*features.columns, F.lit(0).alias("district_segment"), F.lit(1).alias("k"))
    k = table.filter("chosen").first()["k"]
    return model.transform(vectors).select(
        *features.columns, F.col("segment").cast("int").alias("district_segment"), F.lit(int(k)).alias("k")
    )


def district_segments(spark, data_dir, min_sales: int = DISTRICT_MIN_SALES):
    """Districts with their k-means segment, k chosen by silhouette."""
    return label_districts(spark, _features(spark, data_dir, min_sales))


def transaction_segments(spark, data_dir, restarts: int = 10):
    """Every modelling row with a k-means sale segment; k chosen from
    4-10 by the linear-time silhouette. The fits run over distinct feature
    combinations, weighted by their sales."""
    rows = jobs.model_dataset(spark, data_dir).select(*SAMPLE_COLUMNS)
    ensure_checkpoint_dir(spark)
    points = segments.sale_points(rows).checkpoint()
    vectorized = segments.sale_vectors(points)
    vectors = vectorized(points).select("features", "n").cache()
    table, model = segments.select_k(spark, vectors, SALE_K, restarts=restarts, weight="n")
    vectors.unpersist()
    if model is None:
        return rows.select(*SAMPLE_COLUMNS, F.lit(0).alias("segment_id"), F.lit(1).alias("k"))
    k = table.filter("chosen").first()["k"]
    labelled = model.transform(vectorized(rows))
    return labelled.select(*SAMPLE_COLUMNS, F.col("segment").cast("int").alias("segment_id"), F.lit(int(k)).alias("k"))


def transaction_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the k-means sale segments."""
    return segments.sale_segment_profiles(transaction_segments(spark, data_dir))


def segment_summary(spark, data_dir, segment: int | None = None, min_sales: int = DISTRICT_MIN_SALES):
    """Per k-means district segment (or one of them): district count and the
    plain means of median price, rates and spread."""
    labelled = district_segments(spark, data_dir, min_sales)
    if segment is not None:
        labelled = labelled.filter(F.col("district_segment") == segment)
    return labelled.groupBy("district_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("districts"),
        F.avg("median_price").alias("median_price"),
        F.avg("new_build_rate").alias("new_build_rate"),
        F.avg("freehold_rate").alias("freehold_rate"),
        F.avg("iqr_price").alias("iqr_price"),
    ).orderBy("district_segment")

"""Market segments: districts and sales grouped by k-means, with exact
rule-based stand-ins, silhouette scores and segment profiles.

District tables have one row per district, a number fixed by geography, not
by the volume of sales; the silhouette over them is exact and computed block
by block. Sale segments come from k-means over the distinct feature
combinations, each weighted by its sales, and candidate k are scored with MLlib's
silhouette in time linear in the points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pricepulse.functions.quantiles import price_measures
from pricepulse.operators.kmeans import Clusters, fit_all

# Numeric district features, in the order of the district feature table.
DISTRICT_FEATURES = [
    "n_sales", "median_price", "avg_price", "iqr_price", "new_build_rate", "freehold_rate",
    "share_flat", "share_semi", "share_detached", "share_terraced", "share_other",
]
# Points of a block in the exact silhouette; a task compares two blocks.
SILHOUETTE_BLOCK = 2_000
# Candidates scored at once as concurrent Spark jobs.
MAX_PARALLEL_SCORES = 8


def standardize(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """z = (value - mean) / population sd per column (0 for a constant
    column), keeping ``keys``. The means and deviations come from one
    aggregate row, so no row moves between partitions."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = df.agg(*aggs).first()
    out = [F.col(k) for k in keys]
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).cast("double").alias(f"z_{c}"))
    return df.select(*out)


def price_tiles(features: DataFrame, tiles: int = 3) -> DataFrame:
    """Adds ``district_segment``: districts ordered by median price (then
    county, district) cut into equal-count tiles numbered from 0. The window
    has no partition key, so it runs in one task; it sees one row per
    district."""
    w = Window.orderBy("median_price", "county", "district")
    return features.withColumn("district_segment", (F.ntile(tiles).over(w) - 1).cast("int"))


def _distance_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Per asking point and segment: the sum of its distances to the other block's points of that segment."""
    asking, asked = rows[rows["_asks"]], rows[~rows["_asks"]]
    out = []
    if len(asking) and len(asked):
        to = np.array(asked["_x"].tolist(), dtype=float)
        weights = asked["_w"].to_numpy(dtype=float)
        labels = asked["_lab"].to_numpy()
        for lab, x, w in zip(asking["_lab"], asking["_x"], asking["_w"]):
            distances = np.sqrt(((to - np.asarray(x, dtype=float)) ** 2).sum(axis=1)) * weights
            out += [(lab, x, w, other, distances[labels == other].sum()) for other in np.unique(labels)]
    return pd.DataFrame(out, columns=["_lab", "_x", "_w", "_other", "_sum"])


def silhouette(points: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Exact mean silhouette with Euclidean distance: one row with
    ``n_points`` and ``silhouette``.

    Equal points are counted once with a weight. Points are dealt into blocks
    of about ``SILHOUETTE_BLOCK``; each task measures one block against
    another, and Spark adds up the sums, so no task or driver holds all points.
    A point alone in its segment scores 0.
    """
    x = F.array(*[F.col(c).cast("double") for c in features])
    rows = (
        points.select(F.col(label).cast("int").alias("_lab"), x.alias("_x"))
        .groupBy("_lab", "_x")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    blocks = rows.count() // SILHOUETTE_BLOCK + 1
    own, every = F.pmod(F.xxhash64("_lab", "_x"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = rows.select("*", F.lit(True).alias("_asks"), own.cast("int").alias("_i"), every.alias("_j"))
    asked = rows.select("*", F.lit(False).alias("_asks"), every.alias("_i"), own.cast("int").alias("_j"))
    sums = (
        asking.unionByName(asked)
        .groupBy("_i", "_j")
        .applyInPandas(_distance_sums, "_lab int, _x array<double>, _w long, _other int, _sum double")
        .groupBy("_lab", "_x", "_w", "_other")
        .agg(F.sum("_sum").alias("_sum"))
    )
    sizes = rows.groupBy(F.col("_lab").alias("_other")).agg(F.sum("_w").alias("_size"))
    same = F.col("_lab") == F.col("_other")
    scored = sums.join(sizes, "_other").groupBy("_lab", "_x", "_w").agg(
        F.max(F.when(same & (F.col("_size") > 1), F.col("_sum") / (F.col("_size") - 1))).alias("_a"),
        F.min(F.when(~same, F.col("_sum") / F.col("_size"))).alias("_b"),
    )
    top = F.greatest("_a", "_b")
    score = F.when(F.col("_a").isNull() | F.col("_b").isNull() | (top == 0), 0.0).otherwise((F.col("_b") - F.col("_a")) / top)
    return scored.agg(
        F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("n_points"),
        (F.sum(score * F.col("_w")) / F.sum("_w")).alias("silhouette"),
    )


def district_segment_profiles(segments: DataFrame, label: str = "district_segment") -> DataFrame:
    """Per segment: district count and plain means of price, rates, spread
    and type shares (every district weighs the same)."""
    return (
        segments.groupBy(label)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_districts"),
            F.avg("median_price").alias("avg_median_price"),
            F.avg("new_build_rate").alias("avg_new_build_rate"),
            F.avg("freehold_rate").alias("avg_freehold_rate"),
            F.avg("iqr_price").alias("avg_iqr_price"),
            F.avg("share_flat").alias("avg_share_flat"),
            F.avg("share_detached").alias("avg_share_detached"),
        )
        .orderBy(F.desc("n_districts"), label)
    )


def segment_headlines(profiles: DataFrame, label: str = "district_segment") -> DataFrame:
    """The largest segment and the one with the highest mean new-build rate,
    ties to the lower segment number."""
    largest = F.min_by(F.struct(F.col(label), F.col("n_districts")), F.struct(-F.col("n_districts"), F.col(label)))
    newest = F.min_by(
        F.struct(F.col(label), F.col("avg_new_build_rate")), F.struct(-F.col("avg_new_build_rate"), F.col(label))
    )
    one = profiles.agg(largest.alias("l"), newest.alias("w"))
    return one.select(
        F.col("l")[label].cast("int").alias("largest_segment"),
        F.col("l")["n_districts"].cast("bigint").alias("largest_n_districts"),
        F.col("w")[label].cast("int").alias("newest_segment"),
        F.col("w")["avg_new_build_rate"].alias("newest_new_build_rate"),
    )


def segment_districts(segments: DataFrame, segment: int | None = None, k: int = 300) -> DataFrame:
    """Districts of one segment (or all), busiest first, at most ``k``."""
    rows = segments if segment is None else segments.filter(F.col("district_segment") == segment)
    return rows.select(
        "county", "district", "district_segment", "n_sales", "median_price", "new_build_rate",
        "freehold_rate", "iqr_price", "share_flat", "share_detached",
    ).orderBy(F.desc("n_sales"), "county", "district").limit(k)


def flag_segments(model_rows: DataFrame) -> DataFrame:
    """Stand-in sale segments from the two flags: 2 * new build + freehold."""
    return model_rows.withColumn(
        "segment_id", (F.col("is_new_build") * 2 + F.col("is_freehold")).cast("int")
    )


def sale_segment_profiles(labelled: DataFrame, label: str = "segment_id") -> DataFrame:
    """Per sale segment: rows, exact median and mean price, flag rates;
    biggest first."""
    measures = price_measures(
        labelled, [label], volume="n", revenue=None, mean="mean_price", rates=True,
    )
    return measures.select(
        F.col(label).cast("int").alias(label), "n", "median_price", "mean_price", "new_build_rate", "freehold_rate"
    ).orderBy(F.desc("n"), label)


# k-means -----------------------------------------------------------------------

def district_vectors(scaled: DataFrame) -> DataFrame:
    cols = [f"z_{c}" for c in DISTRICT_FEATURES]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(scaled)


SALE_NUMBERS = ["log_price", "is_new_build", "is_freehold"]
SALE_CODES = ["property_type", "duration", "county"]


def sale_points(model_rows: DataFrame) -> DataFrame:
    """The distinct combinations of clustering features, and how many sales share each (``n``)."""
    return model_rows.groupBy(*SALE_NUMBERS, *SALE_CODES).agg(F.count(F.lit(1)).cast("double").alias("n"))


def sale_vectors(points: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``features``, the sale clustering space, to points or sales.

    Log price and flags are scaled to mean 0 and unit population deviation over
    all sales; type, tenure and county are one-hot.
    """
    weight = F.sum("n")
    means = {c: F.sum(F.col("n") * F.col(c)) / weight for c in SALE_NUMBERS}
    squares = {c: F.sum(F.col("n") * F.col(c) * F.col(c)) / weight for c in SALE_NUMBERS}
    moments = points.agg(
        *(means[c].alias(f"m_{c}") for c in SALE_NUMBERS),
        *(F.sqrt(F.greatest(squares[c] - means[c] * means[c], F.lit(0.0))).alias(f"d_{c}") for c in SALE_NUMBERS),
    ).first()
    indexer = StringIndexer(inputCols=SALE_CODES, outputCols=[f"_{c}_i" for c in SALE_CODES], handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"_{c}_i" for c in SALE_CODES], outputCols=[f"_{c}_v" for c in SALE_CODES], dropLast=False)
    numbers = [f"_z_{c}" for c in SALE_NUMBERS]
    assembler = VectorAssembler(inputCols=[*numbers, *(f"_{c}_v" for c in SALE_CODES)], outputCol="features")
    fitted = Pipeline(stages=[indexer, encoder, assembler]).fit(_scaled(points, moments))
    return lambda df: fitted.transform(_scaled(df, moments))


def _scaled(df: DataFrame, moments: Row) -> DataFrame:
    for c in SALE_NUMBERS:
        mean, deviation = moments[f"m_{c}"] or 0.0, moments[f"d_{c}"] or 1.0
        df = df.withColumn(f"_z_{c}", (F.col(c) - mean) / deviation)
    return df


def select_k(
    spark: SparkSession,
    vectors: DataFrame,
    candidates: Sequence[int],
    restarts: int = 3,
    seed: int = 42,
    exact_features: Sequence[str] | None = None,
    weight: str | None = None,
) -> tuple[DataFrame, Clusters | None]:
    """Fit k-means for each candidate k with ``restarts`` seeds; keep, per k,
    the restart with the lowest within-segment cost, and score it by
    silhouette. With ``exact_features`` the silhouette is the exact Euclidean
    one over those columns; otherwise MLlib's linear-time silhouette on
    squared distances. A row counts as often as its ``weight`` column says,
    which the exact silhouette does not support. Returns the table of candidates (best marked) and the
    chosen model. Candidates that need more points than there are are
    skipped; with fewer than three points every point forms one segment, and
    the model is None."""
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="segment")
    if weight:
        evaluator = evaluator.setWeightCol(weight)
    n_points = vectors.count()
    schema = "k int, seed int, within_cost double, silhouette double"
    # A silhouette needs at least two segments and a point outside each.
    usable = [k for k in candidates if 2 <= k <= n_points - 1]
    if not usable:
        one = spark.createDataFrame([(1, seed, None, None)], schema).withColumn("chosen", F.lit(True))
        return one, None
    best: dict[int, Clusters] = {}
    for fit in fit_all(vectors, usable, [seed + r for r in range(restarts)], weight=weight):
        if fit.k not in best or fit.cost < best[fit.k].cost:
            best[fit.k] = fit

    def score(k: int) -> float:
        labelled = best[k].transform(vectors)
        if exact_features is not None:
            return silhouette(labelled, "segment", exact_features).first()["silhouette"]
        return evaluator.evaluate(labelled)

    with ThreadPoolExecutor(max_workers=min(MAX_PARALLEL_SCORES, len(usable))) as pool:
        scores = dict(zip(usable, pool.map(score, usable)))
    rows = [(k, best[k].seed, best[k].cost, float(scores[k])) for k in usable]
    table = spark.createDataFrame(rows, schema)
    best_k = max(rows, key=lambda r: (r[3], -r[0]))[0]
    table = table.withColumn("chosen", F.col("k") == F.lit(best_k)).orderBy("k")
    return table, best[best_k]

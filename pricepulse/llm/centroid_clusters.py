"""Clusters of vectors around integer centroids, in Spark's own expressions.

Vectors are scaled to whole numbers, so that distances and means are exact and
every run gives the same clusters. The centroids are literals in the plan:
``zip_with`` and ``aggregate`` sum up a vector's squared distance to each of
them and ``array_min`` over (distance, cluster) picks the nearest. One column
sum per component then moves the centroids. Only the sums of the clusters, a
row for each of them, reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.session import ensure_checkpoint_dir

#: Whole numbers are kept within this limit on both sides, so that squared distances fit in a long.
LARGEST = 2**27
_INFINITY = float("inf")

Centroids = list[list[int]]


def whole_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``_id`` and ``_v``, every component x as floor(scale * x), of the vectors with ``dims`` finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < _INFINITY, F.lit(False)))
    scaled = F.transform(
        vector_col,
        lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))),
    )
    return vectors.filter((F.size(vector_col) == dims) & finite).select(F.col(id_col).alias("_id"), scaled.alias("_v"))


def first_centroids(whole: DataFrame, k: int, seed: int) -> Centroids:
    """The vectors whose SHA-256 of ``seed:id`` comes first; vectors without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")).cast("binary"), 256)
    return [r["_v"] for r in whole.orderBy(order.asc_nulls_last(), "_v").limit(k).select("_v").collect()]


def _literal(numbers: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{n}L' for n in numbers)})")


def nearest(centroids: Centroids) -> Column:
    """The struct (``distance``, ``cluster``) of the centroid nearest to ``_v``; the smaller number wins a tie."""

    def distance(centroid: list[int]) -> Column:
        apart = F.zip_with("_v", _literal(centroid), lambda a, b: a - b)
        return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)

    choices = (F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))
    return F.array_min(F.array(*choices))


def move_centroids(whole: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.col("_v")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = whole.groupBy(nearest(centroids)["cluster"].alias("cluster")).agg(F.count(F.lit(1)).alias("n"), *sums)
    moved = list(centroids)
    for cluster, n, *totals in found.collect():
        moved[cluster] = [total // n for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per usable vector: its id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    The k first vectors in the order of a seeded hash are the first centroids;
    after ``rounds`` moves every vector is assigned once more. Distances are
    squared. ``cluster_inertia`` and ``inertia`` add them up over the cluster
    and over all vectors, and are null beyond the range of a long.

    Vectors that are null, have another length, or hold null, NaN or infinity
    are left out. Components beyond 2**27 after scaling count as that limit.
    Vectors without an id are clustered like others but become first centroids
    only where too few have one; repeated rows count as often as they occur.
    Fewer than k vectors make as many clusters. Without any vector the result is
    empty. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = whole_vectors(vectors, dims, scale, id_col, vector_col)
    centroids = first_centroids(whole, k, seed) or [[0] * dims]
    for _ in range(rounds):
        centroids = move_centroids(whole, centroids)
    found = whole.select("_id", nearest(centroids).alias("_near")).select("_id", "_near.cluster", "_near.distance").checkpoint()
    inertia = dict(found.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = None if None in inertia.values() else sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def per_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast(kind) for v in values)), F.col("cluster") + 1)

    return found.select(
        F.col("_id").alias(id_col),
        "cluster",
        "distance",
        per_cluster([inertia.get(i) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(total if total is None or total < 2**63 else None).cast("long").alias("inertia"),
        per_cluster(digests, "string").alias("centroid_sha256"),
    )

"""Cluster districts by each party's share of contributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import safe_divide, total
from giftpanel.operators.joins import null_safe_join, repartition_by_keys
from giftpanel.operators.ordered import number_rows
from giftpanel.plans.cleaning import select_positive_gifts
from giftpanel.runtime.workspace import (
    materialise,
    materialise_with_count,
    materialise_with_metrics,
    create_scratch_folder,
)
from giftpanel.schemas import INT, TEXT, build_schema
from giftpanel.sources.inputs import Inputs

_DISTRICT = "electoral_district"
_PARTY = "recipient_party"
_METHODS = ("k_means", "leading_party")
_FEATURES_SCHEMA = build_schema(
    electoral_district=TEXT, features=VectorUDT(), leading_party=INT
)


def compute_party_shares(records: DataFrame, min_gifts: int) -> DataFrame:
    """Compute each party's ``amount`` and ``share`` in every district with at least ``min_gifts`` gifts."""
    party_totals = (
        select_positive_gifts(records, [_DISTRICT, _PARTY])
        .groupBy(_DISTRICT, _PARTY)
        .agg(total("amount").alias("amount"), F.count("*").alias("n_gifts"))
    )
    district_totals = party_totals.groupBy(_DISTRICT).agg(
        total("amount").alias("all_parties"), F.sum("n_gifts").alias("n_records")
    )
    shares = null_safe_join(
        party_totals,
        district_totals.filter(F.col("n_records") >= min_gifts),
        [_DISTRICT],
    )
    return shares.withColumn(
        "share", safe_divide(F.col("amount"), F.col("all_parties"))
    )


def segment_districts(
    records: DataFrame, n_segments: int, min_gifts: int, seed: int
) -> DataFrame:
    """Assign each district a ``segment`` and compute its ``distance`` from the segment centroid.

    K-means can converge to a poor local optimum, so it is compared with a baseline that groups districts by
    which of the largest parties leads there. The result with the lower within-cluster sum of squares is returned.
    """
    shares = materialise(compute_party_shares(records, min_gifts))
    ranked_parties = (
        shares.groupBy(_PARTY)
        .agg(F.sum("amount").alias("amount"))
        .orderBy(F.desc("amount"), _PARTY)
    )
    top_parties = [row[_PARTY] for row in ranked_parties.take(n_segments)]
    distances = _compute_centroid_distances(
        shares,
        materialise(_build_candidate_segments(shares, top_parties, n_segments, seed)),
    )
    cost_exprs = {
        method: F.sum(F.when(F.col("method") == method, F.col("distance") ** 2))
        for method in _METHODS
    }
    candidates, costs = materialise_with_metrics(distances, **cost_exprs)
    best_method = min(_METHODS, key=lambda method: costs[method] or 0.0)
    return candidates.filter(F.col("method") == best_method).select(
        _DISTRICT, "n_records", "segment", "distance"
    )


def _build_candidate_segments(
    shares: DataFrame, top_parties: list[str], n_segments: int, seed: int
) -> DataFrame:
    """Return each district's ``segment`` under each clustering ``method``."""
    party_indices, n_parties = materialise_with_count(
        number_rows(shares.select(_PARTY).distinct(), [], [_PARTY], "axis")
    )
    top_party_index = (
        F.array_position(
            F.lit(sorted(top_parties)).cast("array<string>"), F.col(_PARTY)
        ).cast("int")
        - 1
    )
    leading_party = F.min(
        F.when(
            top_party_index >= 0,
            F.struct(-F.col("amount"), top_party_index.alias("place")),
        )
    )["place"]
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("axis") - 1).cast("int").alias("axis"), "share"))
    )
    # No Spark SQL function builds a sparse vector, so write the underlying struct and read it back as VectorUDT.
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(n_parties).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    by_district = null_safe_join(shares, party_indices, [_PARTY]).groupBy(_DISTRICT)
    scratch_dir = create_scratch_folder(shares.sparkSession)
    district_features = by_district.agg(
        vector.alias("features"),
        F.coalesce(leading_party, F.lit(0)).alias("leading_party"),
    )
    district_features.write.parquet(f"{scratch_dir}/points")
    district_vectors = shares.sparkSession.read.schema(_FEATURES_SCHEMA).parquet(
        f"{scratch_dir}/points"
    )
    # Partition and sort deterministically so seeded k-means initialisation does not depend on input partitioning.
    points = repartition_by_keys(district_vectors, _DISTRICT).sortWithinPartitions(
        _DISTRICT
    )
    if n_parties:
        points = (
            KMeans(k=n_segments, seed=seed, predictionCol="k_means")
            .fit(points)
            .transform(points)
        )
    else:
        points = points.withColumn("k_means", F.col("leading_party"))
    return points.unpivot(_DISTRICT, list(_METHODS), "method", "segment")


def _compute_centroid_distances(shares: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute Euclidean distances to the segment centroids over all parties, without materialising zero shares."""
    group_keys = ["method", "segment"]
    segment_shares = null_safe_join(shares, segments, [_DISTRICT])
    segment_sizes = segments.groupBy(*group_keys).agg(F.count("*").alias("n_districts"))
    share_totals = segment_shares.groupBy(*group_keys, _PARTY).agg(
        F.sum("share").alias("summed")
    )
    mean = F.col("summed") / F.col("n_districts")
    # Use decimals so the squares cancel to exactly zero when subtracted from their own sum below.
    squared_mean = (mean**2).cast("decimal(28,26)")
    centroids = null_safe_join(share_totals, segment_sizes, group_keys).select(
        *group_keys, _PARTY, mean.alias("mean"), squared_mean.alias("square")
    )
    squared_norms = centroids.groupBy(*group_keys).agg(
        F.sum("square").alias("all_squares")
    )
    partial_sums = (
        null_safe_join(segment_shares, centroids, [*group_keys, _PARTY])
        .groupBy(*group_keys, _DISTRICT, "n_records")
        .agg(
            F.sum((F.col("share") - F.col("mean")) ** 2).alias("present"),
            F.sum("square").alias("own_squares"),
        )
    )
    zero_share_term = (F.col("all_squares") - F.col("own_squares")).cast("double")
    return null_safe_join(partial_sums, squared_norms, group_keys).withColumn(
        "distance", F.sqrt(F.col("present") + zero_share_term)
    )


def district_segments(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 5,
    min_gifts: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster districts by each party's share of contributions."""
    return segment_districts(
        Inputs(spark, data_dir).records(), n_segments, min_gifts, seed
    )

"""Segment businesses by sales volume, average ticket and rating.

Uses k-means with deterministic initialisation. Sampling the initial centroids would depend on
partitioning, so segment assignments could change between runs.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vendaval.functions.columns import constant_array
from vendaval.operators.marts import business_ranking
from vendaval.runtime.scratch import materialize

NUM_SEGMENTS = 4

_METRIC_COLUMNS = ("business_key", "qtd_vendas", "ticket_medio", "avaliacao_media")
_FEATURES = ("ln(qtd_vendas)", "ln(ticket_medio)", "avaliacao_media")
_SCALED_COLUMNS = [f"z{i}" for i in range(len(_FEATURES))]

# Initialisation bins features by half standard deviations, giving at most 13**3 grid cells.
_GRID_CELL_EXPR = "floor(2 * least(greatest({axis}, -3), 3))"
_NUM_RESTARTS = 8
_MAX_STEPS = 50
_CONVERGENCE_TOLERANCE = 0.02
# Floating-point sums vary slightly with row order; round to keep results reproducible.
_DECIMALS = 9

log = logging.getLogger(__name__)


def segment_businesses(
    fact: DataFrame, dim_business: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a `segmento` to each rated business with a positive average ticket.

    Segments are numbered from 1 in descending order of mean sales count.
    """
    ranking = business_ranking(fact, dim_business).select(*_METRIC_COLUMNS)
    businesses = materialize(
        ranking.filter("ticket_medio > 0 AND avaliacao_media IS NOT NULL")
    )
    features = _standardize_features(businesses)
    centroids = _init_centroids(features, num_segments)
    if not len(centroids):
        return businesses.withColumn("segmento", F.lit(1))

    clusters = _summarize_clusters(features, centroids)
    for _ in range(_MAX_STEPS):
        new_centroids = np.array([cluster.mean for cluster in clusters]).round(
            _DECIMALS
        )
        if np.abs(new_centroids - centroids).max() < _CONVERGENCE_TOLERANCE:
            break
        new_clusters = _summarize_clusters(features, new_centroids)
        if len(new_clusters) < len(clusters):
            break
        centroids, clusters = new_centroids, new_clusters
    else:
        log.warning("The segments had not converged after %d steps", _MAX_STEPS)

    by_volume = sorted(
        clusters, key=lambda cluster: (-cluster.sales, cluster.lowest_key)
    )
    segment_ids = constant_array(
        [by_volume.index(cluster) + 1 for cluster in clusters], "int"
    )
    return features.select(
        *_METRIC_COLUMNS,
        F.get(segment_ids, _nearest_centroid(centroids)).alias("segmento"),
    )


def _standardize_features(businesses: DataFrame) -> DataFrame:
    """Add a z-score column for each feature. Constant features are set to 0."""
    feature_stats = businesses.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    scaled_exprs = []
    for col_name, feature, stats in zip(_SCALED_COLUMNS, _FEATURES, feature_stats):
        mean, stddev = (round(value or 0.0, _DECIMALS) for value in stats)
        z_score = f"({feature} - ({mean}D)) / {stddev}D" if stddev else "0D"
        scaled_exprs.append(f"{z_score} AS {col_name}")
    return businesses.selectExpr("*", *scaled_exprs)


def _init_centroids(features: DataFrame, k: int) -> np.ndarray:
    """Return the best centroids of several k-means runs on one weighted business per grid cell."""
    vectors = features.withColumn("point", F.array(*_SCALED_COLUMNS))
    cells = sorted(
        vectors.groupBy(
            F.array(
                [F.expr(_GRID_CELL_EXPR.format(axis=name)) for name in _SCALED_COLUMNS]
            )
        )
        .agg(
            F.expr("min_by(point, xxhash64(business_key)) AS point"),
            F.count("*").alias("n"),
        )
        .select("point", "n")
        .collect()
    )
    if len(cells) < k:
        distinct_points = vectors.select("point").distinct().orderBy("point").head(k)
        return np.array([row.point for row in distinct_points])
    points = np.array([c.point for c in cells])
    weights = np.array([c.n for c in cells], float)
    candidates = [
        _weighted_kmeans(points, weights, k, seed) for seed in range(_NUM_RESTARTS)
    ]
    return min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run k-means++ seeding and Lloyd iterations, stopping before any cluster becomes empty."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centroids) < k:
        costs = weights * _squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
        )
    labels = _squared_distances(points, centroids).argmin(axis=1)
    for _ in range(_MAX_STEPS):
        member_weights = np.eye(k)[labels] * weights[:, None]
        new_centroids = member_weights.T @ points / member_weights.sum(axis=0)[:, None]
        new_labels = _squared_distances(points, new_centroids).argmin(axis=1)
        if len(np.unique(new_labels)) < k:
            break
        centroids = new_centroids
        converged = (new_labels == labels).all()
        labels = new_labels
        if converged:
            break
    else:
        log.warning(
            "Start %d of the segments had not converged after %d steps",
            seed,
            _MAX_STEPS,
        )
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = [
        " + ".join(
            f"pow({name} - ({value}D), 2)"
            for name, value in zip(_SCALED_COLUMNS, centroid)
        )
        for centroid in centroids.tolist()
    ]
    distances_sql = ", ".join(distances)
    return F.expr(
        f"int(array_position(array({distances_sql}), array_min(array({distances_sql})))) - 1"
    )


def _summarize_clusters(features: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Run one Lloyd iteration over all businesses and return a row per non-empty cluster."""
    clusters = features.groupBy(_nearest_centroid(centroids).alias("centre")).agg(
        F.array([F.avg(name) for name in _SCALED_COLUMNS]).alias("mean"),
        F.avg("qtd_vendas").alias("sales"),
        F.min("business_key").alias("lowest_key"),
    )
    return sorted(clusters.collect())

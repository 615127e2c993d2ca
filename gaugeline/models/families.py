"""K-means clustering of machines by their standardised sensor means."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.aggregates import varies
from gaugeline.functions.values import Sql, named_columns, number
from gaugeline.models.machines import filter_complete_readings
from gaugeline.operators.columns import with_columns
from gaugeline.operators.ordering import with_row_numbers
from gaugeline.plant import MEASURES
from gaugeline.sinks.tables import SnapshotTable
from gaugeline.sources.tables import create_literal_table
from gaugeline.storage import materialize

Centroids = Mapping[int, Sequence[float]]

_MODEL_SCHEMA = "means array<double>, scales array<double>, centres array<struct<cluster: int, point: array<double>>>"
# K-means has converged once at most this fraction of the machines would be reassigned.
_CONVERGENCE_TOLERANCE = 0.008
# Squared distances up to this value are treated as floating-point error.
_DISTANCE_EPSILON = 1e-20


def _measure_array(template: str) -> Sql:
    return f"array({', '.join(template.format(name) for name in MEASURES)})"


def _squared_distance(centroid: Sequence[float]) -> Sql:
    return " + ".join(
        f"pow({name} - {number(value)}, 2)" for name, value in zip(MEASURES, centroid)
    )


def _nearest_centroid(centroids: Centroids) -> Sql:
    """Build a ``struct<squared, cluster>`` expression for the nearest centroid."""
    candidates = (
        f"struct({_squared_distance(point)} AS squared, {n} AS cluster)"
        for n, point in centroids.items()
    )
    return f"array_min(array({', '.join(candidates)}))"


@dataclass(frozen=True)
class ClusterModel:
    """Feature scaling parameters and the cluster centroids in standardised units."""

    means: Sequence[float]
    scales: Sequence[float]
    centres: Centroids

    def standardise(self, machines: DataFrame) -> DataFrame:
        """Standardise the output of ``machine_means``."""
        scaling = zip(MEASURES, self.means, self.scales)
        return with_columns(
            machines,
            **{
                name: f"({name} - {number(mean)}) * {number(scale)}"
                for name, mean, scale in scaling
            },
        )

    def place(self, machines: DataFrame) -> DataFrame:
        """Return the nearest ``cluster`` and the ``distance`` to its centroid for each machine, including unseen ones."""
        assigned = with_columns(
            self.standardise(machines), nearest=_nearest_centroid(self.centres)
        )
        return assigned.selectExpr(
            "machine_id", "nearest.cluster", "sqrt(nearest.squared) AS distance"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling parameters and centroids as a single-row table, overwriting any existing model."""
        row = (self.means, self.scales, sorted(self.centres.items()))
        SnapshotTable(spark, path).write(
            create_literal_table(spark, [row], _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        means, scales, centroids = SnapshotTable(spark, path).read().first()
        return cls(means, scales, dict(centroids))


def machine_means(telemetry: DataFrame, min_readings: int = 10) -> DataFrame:
    """Return the mean of every measure for each machine with at least ``min_readings`` complete readings."""
    means = named_columns(
        readings="count(*)", **{name: f"avg({name})" for name in MEASURES}
    )
    machines = filter_complete_readings(telemetry).groupBy("machine_id").agg(*means)
    return machines.filter(f"readings >= {min_readings}").drop("readings")


def cluster_machines(
    machines: DataFrame, num_clusters: int = 5
) -> tuple[ClusterModel, DataFrame]:
    """Cluster the output of ``machine_means`` and return the model and each machine's cluster assignment.

    Lloyd's algorithm is initialised with equal-sized buckets by rotation speed. This needs no random
    seed, and since no iteration increases the cost, the result is at least as compact as those buckets.
    Each iteration is a single aggregation that collects up to ``num_clusters`` rows to the driver.
    """
    ranked = with_row_numbers(machines, ["rotate", "machine_id"])
    num_points, means, scales = ranked.selectExpr(
        "count(*)",
        _measure_array("coalesce(avg({0}), 0D)"),
        _measure_array(
            f"coalesce(try_divide(int({varies('{0}')}), stddev_pop({{0}})), 0D)"
        ),
    ).first()
    points = materialize(ClusterModel(means, scales, {}).standardise(ranked), "points")
    assignment, centroids = _run_kmeans(
        points,
        f"int((position - 1) * {num_clusters} DIV {max(num_points, 1)})",
        num_clusters,
        num_points,
    )
    when_clauses = " ".join(
        f"WHEN cluster = {n} THEN {_squared_distance(point)}"
        for n, point in centroids.items()
    )
    distance = f"sqrt(CASE {when_clauses} END)" if centroids else "0D"
    assigned = with_columns(points, cluster=assignment).selectExpr(
        "machine_id", "cluster", f"{distance} AS distance"
    )
    return ClusterModel(means, scales, centroids), assigned


def _run_kmeans(
    points: DataFrame, assignment: Sql, num_clusters: int, num_points: int
) -> tuple[Sql, Centroids]:
    """Refine the cluster assignment until nearly all points are assigned to their nearest centroid."""
    centroids, _ = _update_centroids(points, assignment, assignment)
    while centroids:
        seeds = _reseed_empty_cluster(points, centroids, num_clusters)
        new_assignment = f"{_nearest_centroid(seeds)}.cluster"
        new_centroids, num_reassigned = _update_centroids(
            points, new_assignment, assignment
        )
        if num_reassigned <= _CONVERGENCE_TOLERANCE * num_points and len(seeds) == len(
            centroids
        ):
            break
        assignment = new_assignment
        centroids = new_centroids
    return assignment, centroids


def _update_centroids(
    points: DataFrame, assignment: Sql, previous_assignment: Sql
) -> tuple[Centroids, int]:
    """Return the centroids for an assignment and the number of reassigned points."""
    clusters = with_columns(points, cluster=assignment).groupBy("cluster")
    rows = clusters.agg(
        *named_columns(
            centre=_measure_array("avg({})"),
            moved=f"count_if(cluster != {previous_assignment})",
        )
    ).collect()
    return {row.cluster: row.centre for row in rows}, sum(row.moved for row in rows)


def _reseed_empty_cluster(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed one empty cluster at the point farthest from its nearest centroid."""
    empty_clusters = sorted(set(range(num_clusters)) - set(centroids))
    if not empty_clusters:
        return centroids
    farthest = (
        f"max(struct({_nearest_centroid(centroids)}.squared, {_measure_array('{}')}))"
    )
    squared_distance, point = points.selectExpr(farthest).first()[0]
    return (
        {**centroids, empty_clusters[0]: point}
        if squared_distance > _DISTANCE_EPSILON
        else centroids
    )

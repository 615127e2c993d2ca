"""Candidate generation for the chosen-path similarity join (based on Christiani, Pagh and Sivertsen, 2018).

Each set is represented by MinHash samples of its elements. A run starts with all sets in one
bucket and splits each bucket on a sample selected by the path so far. Two sets stay together if they
share that sample, which happens with probability equal to their Jaccard similarity. Buckets are split
recursively until they are small enough for pairwise comparison.

A set that ends a run at depth ``d`` collides with a given similar set with probability at least
``threshold ** d``. Runs are repeated, only for the sets that need them, until the target recall is reached.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import arrays, frames
from gaugeline.llm.components import connected_components, union_sets

NUM_SAMPLES = 128
SKETCH_SCHEMA = "samples binary, marks binary"

_MULTIPLIERS = arrays.mix64(np.arange(1, NUM_SAMPLES + 1)).astype(np.uint32) | 1
# The hash path for one run. Each step hashes the previous hash together with the sample it selects.
_PATH_SQL = f"""aggregate(sequence(1, {{depth}}), array(hash(run)), (path, step) -> array_append(path,
    hash(element_at(path, -1), substring(samples, 4 * pmod(element_at(path, -1), {NUM_SAMPLES}) + 1, 4))))"""


def compute_sketches(elements: np.ndarray, bounds: np.ndarray) -> frames.Columns:
    """Compute the 32-bit MinHash ``samples`` of each fingerprint set, and their low bytes as ``marks``."""
    non_empty = np.diff(bounds) > 0
    hashes32 = elements.astype(np.uint32)
    starts = bounds[:-1][non_empty]
    samples = np.stack(
        [np.minimum.reduceat(hashes32 * factor, starts) for factor in _MULTIPLIERS],
        axis=1,
    ).ravel()
    sketch_bounds = arrays.lengths_to_bounds(non_empty * NUM_SAMPLES)
    return {
        "samples": arrays.blobs(sketch_bounds, samples),
        "marks": arrays.blobs(sketch_bounds, samples.astype(np.uint8)),
    }


@dataclass(frozen=True)
class ChosenPath:
    """A search that finds pairs of similarity ``threshold`` with probability ``recall``, or higher for closer pairs.

    Bucket sizes are checked at each path depth in ``depths``, and buckets of up to ``bucket_size``
    sets are compared pairwise. A bucket still oversized at the final depth holds sets that splitting
    does not separate, so all of them become candidates.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 256
    depths: tuple[int, ...] = (1, 3, 6)

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

    @property
    def _allowed_miss(self) -> float:
        """The false-negative rate allowed in each of the two phases: bucketing and sketch comparison."""
        return (1 - self.recall) / 2

    @property
    def _least_agreement(self) -> int:
        """The minimum number of matching ``marks`` for a pair at the threshold, within the allowed false-negative rate."""
        p = self.threshold
        cdf = accumulate(
            math.comb(NUM_SAMPLES, n) * p**n * (1 - p) ** (NUM_SAMPLES - n)
            for n in range(NUM_SAMPLES + 1)
        )
        return next(
            n for n, probability in enumerate(cdf) if probability > self._allowed_miss
        )

    def _log_miss(self, depth: int) -> float:
        return math.log(max(1 - self.threshold**depth, self._allowed_miss / 2))

    def candidate_groups(self, sketches: DataFrame, store: frames.Store) -> DataFrame:
        """Return each candidate's group ``root``, given a unique numeric ``node`` and the ``SKETCH_SCHEMA`` columns.

        Candidates are represented as groups, not pairs, so a large cluster of similar sets needs only one row per member.
        """
        assignments = self._run_until_recall(sketches, store)
        members = assignments.filter(F.col("size").between(2, self.bucket_size)).join(
            sketches.select("node", "marks"), "node"
        )
        buckets = (
            members.groupBy("bucket")
            .agg(F.collect_list(F.struct("node", "marks")))
            .drop("bucket")
        )
        matched_links = frames.map_batches(
            buckets,
            partial(_link_bucket_candidates, self._least_agreement),
            "node long, root long",
        )
        oversized_bucket_links = assignments.filter(
            F.col("size") > self.bucket_size
        ).select("node", "root")
        return connected_components(
            store(matched_links).union(oversized_bucket_links), store
        )

    def _run_until_recall(self, sketches: DataFrame, store: frames.Store) -> DataFrame:
        """Return each set's final bucket for each of its runs. Runs execute in rounds of increasing size."""
        pending_df = sketches.select("node", "samples")
        runs = range(math.ceil(math.log(self._allowed_miss) / self._log_miss(2)))
        round_results = []
        while not round_results or not pending_df.isEmpty():
            round_results.append(self._split_until_small(pending_df, runs, store))
            log_miss_df = (
                reduce(DataFrame.union, round_results)
                .groupBy("node")
                .agg(F.sum("log_miss").alias("log_miss"))
            )
            below_recall_df = log_miss_df.filter(
                F.col("log_miss") > math.log(self._allowed_miss)
            )
            pending_df = store(pending_df.join(below_recall_df, "node", "semi"))
            runs = range(runs.stop, 4 * runs.stop)
        return reduce(DataFrame.union, round_results)

    def _split_until_small(
        self, sketches: DataFrame, runs: range, store: frames.Store
    ) -> DataFrame:
        exploded_df = sketches.selectExpr(
            "*", f"explode(sequence({runs.start}, {runs.stop - 1})) AS run"
        )
        pending_df = exploded_df.selectExpr(
            "node", f"{_PATH_SQL.format(depth=self.depths[-1])} AS path"
        )
        assignments = []
        for depth in self.depths:
            members = pending_df.selectExpr(
                "node", "path", f"xxhash64(slice(path, 1, {depth + 1})) AS bucket"
            )
            bucket_stats = members.groupBy("bucket").agg(
                F.count("*").alias("size"), F.min("node").alias("root")
            )
            # Materialise the sizes as a plain join input so Spark can split skewed buckets across tasks.
            sizes = store(bucket_stats.filter("size > 1"))
            needs_split = (F.col("size") > self.bucket_size) & F.lit(
                depth < self.depths[-1]
            )
            assigned_df = store(
                members.join(sizes, "bucket", "left").withColumn(
                    "path", F.when(needs_split, F.col("path"))
                )
            )
            assignments.append(
                assigned_df.filter("path IS NULL")
                .drop("path")
                .withColumn("log_miss", F.lit(self._log_miss(depth)))
            )
            pending_df = assigned_df.filter("path IS NOT NULL")
            if sizes.filter(needs_split).isEmpty():
                break
        return reduce(DataFrame.union, assignments)


def _link_bucket_candidates(least_agreement: int, buckets: pa.Array) -> frames.Columns:
    """Compare ``marks`` pairwise within each bucket and return only the links needed to connect matching members."""
    sizes = buckets.value_lengths().to_numpy()
    members = buckets.flatten()
    marks = arrays.unpack_blobs(members.field("marks"), np.uint8)[1].reshape(
        -1, NUM_SAMPLES
    )
    remaining_in_bucket = np.repeat(sizes, sizes) - arrays.concat_ranges(1, sizes)
    roots = member_indices = left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[remaining_in_bucket[left] >= offset]
        disjoint = left[roots[left] != roots[left + offset]]
        matched = disjoint[
            (marks[disjoint] == marks[disjoint + offset]).sum(axis=1) >= least_agreement
        ]
        roots = union_sets(roots, matched, matched + offset)
    linked = np.flatnonzero(roots != member_indices)
    return {
        "node": members.field("node").take(linked),
        "root": members.field("node").take(roots[linked]),
    }

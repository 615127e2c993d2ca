"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams.

Exact duplicates are first collapsed into one node. The Chosen Path search then builds candidate groups,
and exact similarities are computed within each group. A group too large for one task is hash-partitioned
into panels, and each pair of panels (a tile) is processed separately. Texts so close to the group's
consensus n-grams that any two must be similar form its core, and the rest form its fringe. Pairs within
the core are counted without being compared, so a large cluster costs O(size * fringe), not O(size^2).

Words are split on ASCII whitespace and are not normalized. A text with fewer than n words is treated
as a single n-gram. Null or blank texts never match anything, including their own duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.values import named_columns
from gaugeline.llm import arrays, frames
from gaugeline.llm.chosen_path import SKETCH_SCHEMA, ChosenPath, compute_sketches
from gaugeline.llm.components import connected_components, union_sets
from gaugeline.llm.texts import Texts, window_fingerprints
from gaugeline.operators.skew import LookupTable

# Each text counts as at least this many n-grams when sizing panels, which bounds the number of texts per panel.
_MIN_NGRAMS = 256
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least ``search.threshold``.

    Links are exact; ``search.recall`` bounds the false negative rate. A panel holds about ``panel_ngrams`` n-grams.
    """

    search: ChosenPath = ChosenPath()
    ngram: int = 5
    panel_ngrams: int = 400_000

    def classes(self, documents: DataFrame) -> DataFrame:
        """Add each row's duplicate cluster (connected component) and ``n_links``, its number of other similar rows.

        ``class_id`` is the cluster's minimum ``doc_id``, and is null only if all its ids are null. ``class_key``
        identifies the cluster even when ids are null or duplicated, and is null for documents without
        links. Duplicate rows are treated like any other exact duplicates.
        """
        with frames.working_tables(documents.sparkSession, "join") as materialize:
            nodes = self._nodes(documents, materialize)
            candidates = self._mark_cores(
                self._candidates(documents, nodes, materialize), materialize
            )
            tile_links = self._per_tile(
                candidates, self._links, "node long, root long, links long", materialize
            )
            all_links = materialize(
                tile_links.union(_links_within_cores(candidates, materialize))
            )
            link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
            linked_nodes = link_counts.join(
                connected_components(all_links, materialize), "node"
            )
            members = nodes.join(linked_nodes, "node", "left").selectExpr(
                "digest",
                "first_id",
                "coalesce(root, node) AS class_key",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
            members = materialize(members.filter("n_links > 0"))
            cluster_ids = materialize(
                members.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
            )
            clusters = frames.keep(members.join(cluster_ids, "class_key"), "classes")

        join_key = frames.temp_column_name()
        struct_name = frames.temp_column_name()
        lookup = clusters.select(
            F.col("digest").alias(join_key),
            F.struct("class_id", "class_key", "n_links").alias(struct_name),
        )
        cluster_col = F.col(struct_name)
        output_columns = {
            "class_id": F.coalesce(cluster_col["class_id"], "doc_id"),
            "class_key": cluster_col["class_key"],
            "n_links": F.coalesce(cluster_col["n_links"], F.lit(0)),
        }
        joined = LookupTable(lookup, join_key).join_to(
            documents.withColumn(join_key, frames.text_digest()), "left"
        )
        return joined.withColumns(output_columns).drop(join_key, struct_name)

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return one row per similar pair of distinct texts, with each text's minimum id and their ``similarity``."""
        with frames.working_tables(documents.sparkSession, "join") as materialize:
            candidates = self._candidates(
                documents, self._nodes(documents, materialize), materialize
            )
            matches = self._per_tile(
                candidates,
                self._pairs,
                "one long, other long, similarity double",
                materialize,
            )
            id_exprs = [
                "if(other < one, other, one) AS left_id",
                "if(other < one, one, other) AS right_id",
            ]
            return frames.keep(matches.selectExpr(*id_exprs, "similarity"), "pairs")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster: the one with the minimum ``doc_id``, breaking ties by minimum text."""
        packed = documents.select("doc_id", "text", F.struct("*").alias("row"))
        min_id_rows = self.classes(packed).filter("doc_id <=> class_id")
        canonical = (
            min_id_rows.filter("n_links > 0")
            .groupBy("class_key")
            .agg(F.min_by("row", "text").alias("row"))
        )
        return (
            min_id_rows.filter("n_links = 0")
            .select("row.*")
            .union(canonical.select("row.*"))
        )

    def _nodes(self, documents: DataFrame, materialize: frames.Store) -> DataFrame:
        """Return one row per distinct non-blank text, with a unique ``node`` id."""

        def sketch_batch(column: pa.Array) -> frames.Columns:
            ngrams, bounds = self._ngrams(column)
            return {"n_ngrams": np.diff(bounds), **compute_sketches(ngrams, bounds)}

        hashed = documents.select(
            frames.text_digest().alias("digest"), "doc_id", "text"
        )
        sketches = frames.annotate(
            hashed, sketch_batch, f"n_ngrams long, {SKETCH_SCHEMA}"
        ).filter("n_ngrams > 0")
        grouped_by_text = sketches.groupBy("digest", "n_ngrams", "samples", "marks")
        nodes = grouped_by_text.agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
        return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    def _ngrams(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Texts.of(column).words()
        lengths = np.clip(words.counts, 1, self.ngram)
        counts = words.counts - lengths + 1
        starts = arrays.concat_ranges(words.bounds[:-1], counts)
        return window_fingerprints(
            words.fingerprints(), starts, np.repeat(lengths, counts)
        ), arrays.lengths_to_bounds(counts)

    def _candidates(
        self, documents: DataFrame, nodes: DataFrame, materialize: frames.Store
    ) -> DataFrame:
        """Return the candidate nodes, each with its text and the ``root`` of its group."""
        groups = self.search.candidate_groups(nodes, materialize)
        members = LookupTable(
            materialize(groups.join(nodes.drop("samples", "marks"), "node")), "digest"
        )
        texts = documents.select(
            frames.text_digest().alias("digest"), frames.valid_text().alias("text")
        )
        return materialize(members.join_to(texts).dropDuplicates(["node"])).withColumn(
            "is_core", F.lit(False)
        )

    def _in_panels(self, candidates: DataFrame, materialize: frames.Store) -> DataFrame:
        """Assign each candidate a ``panel`` by hash. Within a group, fringe panels are numbered before core panels."""
        size_expr = f"least(greatest(n_ngrams, {_MIN_NGRAMS}), {self.panel_ngrams})"
        count_sql = f"ceil(sum(if({{}}, {size_expr}, 0)) / {self.panel_ngrams})"
        counts = named_columns(
            fringe_panels=count_sql.format("NOT is_core"),
            core_panels=count_sql.format("is_core"),
        )
        with_counts = LookupTable(
            materialize(candidates.groupBy("root").agg(*counts)), "root"
        ).join_to(candidates)
        panel_expr = "if(is_core, fringe_panels, 0) + pmod(xxhash64(node), if(is_core, core_panels, fringe_panels))"
        return with_counts.withColumn("panel", F.expr(panel_expr))

    def _mark_cores(
        self, candidates: DataFrame, materialize: frames.Store
    ) -> DataFrame:
        """Set ``is_core`` in multi-panel groups. Any consensus gives correct results, so only one panel is sampled."""
        sample = (
            self._in_panels(candidates, materialize)
            .filter("fringe_panels > 1 AND panel = 0")
            .select("root", "text")
        )
        consensus_df = frames.map_groups(
            sample, ["root"], self._consensus, "root long, consensus binary"
        )
        large_groups = LookupTable(materialize(consensus_df), "root")
        if large_groups.is_empty:
            return candidates
        joined = large_groups.join_to(candidates, "left")
        flagged = frames.annotate(
            joined, self._is_core, "is_core boolean", F.col("text"), F.col("consensus")
        )
        return materialize(flagged.drop("consensus"))

    def _consensus(self, panel: pa.Table) -> frames.Columns:
        """Return the n-grams whose occurrence count exceeds half the number of texts in the panel."""
        ngrams, counts = np.unique(self._ngrams(panel["text"])[0], return_counts=True)
        return {
            "root": panel["root"][:1].to_pylist(),
            "consensus": [ngrams[2 * counts > len(panel)].tobytes()],
        }

    def _is_core(self, texts: pa.Array, consensus: pa.Array) -> frames.Columns:
        """Flag texts that would match another text with equally many, but disjoint, differences from the consensus.

        Any two flagged texts are similar, because their worst-case similarity lies between their individual bounds.
        """
        ngrams, bounds = self._ngrams(texts)
        text_indices = arrays.bounds_to_parent_indices(bounds)
        unique = arrays.distinct(arrays.mix64(ngrams + text_indices.view(np.uint64)))
        offsets, consensus_ngrams = arrays.unpack_blobs(consensus, np.uint64)
        in_text = np.isin(
            arrays.mix64(
                consensus_ngrams
                + arrays.bounds_to_parent_indices(offsets).view(np.uint64)
            ),
            unique.values,
        )
        n_consensus = np.diff(offsets)
        n_shared = arrays.totals(in_text, offsets)
        n_missing = n_consensus - n_shared
        n_extra = np.bincount(text_indices[unique.first]) - n_shared
        return {
            "is_core": (n_consensus - 2 * n_missing) / (n_consensus + 2 * n_extra)
            >= self.search.threshold
        }

    def _per_tile(
        self,
        candidates: DataFrame,
        func: Callable[[pa.Table], frames.Columns],
        schema: str,
        materialize: frames.Store,
    ) -> DataFrame:
        """Apply ``func`` to each pair of panels in a group, skipping pairs where both are core panels."""
        opposite_expr = "explode(sequence(0, fringe_panels + if(is_core, 0, core_panels) - 1)) AS opposite"
        exploded = (
            self._in_panels(candidates, materialize)
            .filter("fringe_panels > 0")
            .selectExpr("*", opposite_expr)
        )
        tiles = exploded.selectExpr(
            "*", "least(panel, opposite) AS low", "greatest(panel, opposite) AS high"
        )
        tiles = tiles.select(
            "root", "low", "high", "panel", "node", "first_id", "copies", "text"
        )
        return frames.map_groups(tiles, ["root", "low", "high"], func, schema)

    def _similar(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and similarity of each similar pair in a tile. Each pair belongs to only one tile."""
        panel = tile["panel"].to_numpy()
        in_low = panel == tile["low"][0].as_py()
        in_high = panel == tile["high"][0].as_py()
        low_indices = np.flatnonzero(in_low)
        high_indices = np.flatnonzero(in_high)
        sizes, overlaps = _compute_overlaps(
            *self._ngrams(tile["text"]), in_low, in_high
        )
        similarity = overlaps / (
            sizes[low_indices, None] + sizes[high_indices] - overlaps
        )
        is_similar = similarity >= self.search.threshold
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if (in_low & in_high).any() else is_similar
        )
        return low_indices[rows], high_indices[columns], similarity[rows, columns]

    def _links(self, tile: pa.Table) -> frames.Columns:
        """Return each linked node's component root and number of linked documents within the tile."""
        left, right, _ = self._similar(tile)
        copies = tile["copies"].to_numpy()
        nodes = tile["node"].combine_chunks()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        linked = np.flatnonzero(link_counts)
        roots = union_sets(np.arange(len(tile)), left, right)
        return {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "links": link_counts[linked],
        }

    def _pairs(self, tile: pa.Table) -> frames.Columns:
        left, right, similarity = self._similar(tile)
        ids = tile["first_id"].combine_chunks()
        return {
            "one": ids.take(left),
            "other": ids.take(right),
            "similarity": similarity,
        }


def _links_within_cores(candidates: DataFrame, materialize: frames.Store) -> DataFrame:
    """Link each core node to the documents of all other nodes in the same core, without comparing them."""
    members = candidates.filter("is_core").select("root", "node", "copies")
    cores = materialize(
        members.groupBy("root").agg(
            *named_columns(centre="min(node)", documents="sum(copies)")
        )
    )
    return members.join(cores, "root").selectExpr(
        "node", "centre AS root", "documents - copies AS links"
    )


def _compute_overlaps(
    elements: np.ndarray, bounds: np.ndarray, in_left: np.ndarray, in_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each set and the intersection size of each left/right pair (not valid for self-pairs).

    Intersections are computed in chunks, as products of incidence matrices over the elements present on both sides.
    """
    n_sets = len(bounds) - 1
    cells = np.sort(
        arrays.distinct(elements).inverse * n_sets
        + arrays.bounds_to_parent_indices(bounds)
    )
    elem_ids, set_ids = np.divmod(cells[arrays.run_start_mask(cells)], n_sets)
    sizes = np.bincount(set_ids, minlength=n_sets)
    on_both_sides = (np.bincount(elem_ids, in_left[set_ids]) > 0) & (
        np.bincount(elem_ids, in_right[set_ids]) > 0
    )
    is_shared = on_both_sides & (np.bincount(elem_ids) > 1)
    column_ids = (np.cumsum(is_shared) - 1)[elem_ids[is_shared[elem_ids]]]
    set_ids = set_ids[is_shared[elem_ids]]

    overlaps = np.zeros((in_left.sum(), in_right.sum()))
    n_columns = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // n_sets)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_ids, [start, start + chunk_size]))
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[set_ids[chunk], column_ids[chunk] - start] = 1
        overlaps += incidence[in_left] @ incidence[in_right].T
    return sizes, overlaps

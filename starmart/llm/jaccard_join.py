"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class, identified by a fingerprint, that
is indexed and compared once. No pairs are missed or capped; shingles are compared as 64-bit hashes.

Candidate groups are verified in tiles of bounded size, so large groups are distributed over many
tasks. For connected components, each tile emits only a spanning forest of its edges. Large groups
are first verified within each block. A set is then compared across blocks only if it is outside
the group's largest component and shares enough shingles with other sets to possibly match.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.arrays import to_binary_array, to_list_array, flatten_lists
from starmart.llm.frames import (
    shuffle_cleanup,
    unique_column_name,
    with_lookup,
    with_text_columns,
)
from starmart.llm.jaccard_candidates import (
    REQUIRED_UNITS_SCHEMA,
    build_candidate_groups,
    count_exclusive_keys,
    count_free_units,
    compute_required_units,
)
from starmart.llm.segments import SizeBands
from starmart.llm.shingles import (
    compute_fingerprints,
    label_components,
    build_shingle_sets,
    find_similar_pairs,
)
from starmart.operators.components import connected_components
from starmart.operators.joins import join_dimension, prefilter_for_join
from starmart.runtime import Scratch, materialize

# A tile compares two blocks of about this many shingles each.
BLOCK_SHINGLES = 1 << 19
# Added to each set's size when sizing blocks, which also bounds the number of sets per block.
SET_OVERHEAD = 256


class SimilarityJoin(NamedTuple):
    """All similar pairs, expressed between equivalence classes of identical shingle sets."""

    # doc_id, n_shingles and fingerprint of every row.
    members: DataFrame
    # Fingerprints of every pair of similar classes, with ``one`` < ``other``.
    links: DataFrame


def _fingerprints_to_binary(fingerprints: np.ndarray) -> pa.Array:
    return to_binary_array(fingerprints.ravel(), 2 * np.arange(len(fingerprints) + 1))


def _set_weight() -> Column:
    return col("size") + SET_OVERHEAD


class _JoinStages:
    """Materialized join stages: per-row ``classes``, candidate ``sets`` and their ``groups``."""

    def __init__(
        self,
        texts: DataFrame,
        shingle_words: int,
        similarity: float,
        block_shingles: int,
        scratch: Scratch,
    ):
        self.bands = SizeBands(similarity)
        self.width = shingle_words
        self.block_shingles = block_shingles
        self.scratch = scratch
        self.classes = scratch.store(self._classes(texts))
        self.sets = scratch.store(self._contested_sets(texts))
        self.groups = build_candidate_groups(self.sets, self.bands, scratch)

    def _classes(self, texts: DataFrame) -> DataFrame:
        shingle_words, bands = self.width, self.bands

        def compute_set_metadata(batch: pa.Array) -> list:
            shingles, offsets = build_shingle_sets(batch, shingle_words)
            fingerprints = compute_fingerprints(shingles, offsets)
            sizes = np.diff(offsets)
            return [
                sizes,
                _fingerprints_to_binary(fingerprints),
                compute_required_units(fingerprints, sizes, bands),
            ]

        hashed = texts.withColumn("text_hash", xxhash64("text"))
        schema = f"n_shingles long, fingerprint binary, needs {REQUIRED_UNITS_SCHEMA}"
        return with_text_columns(hashed, "text", compute_set_metadata, schema).drop(
            "text"
        )

    def _contested_sets(self, texts: DataFrame) -> DataFrame:
        """Return the shingles of every class with too few unique subsets to be pruned."""
        shingle_words = self.width

        def shingle_batch(batch: pa.Array) -> list:
            shingles, offsets = build_shingle_sets(batch, shingle_words)
            fingerprints = _fingerprints_to_binary(
                compute_fingerprints(shingles, offsets)
            )
            return [fingerprints, to_list_array(shingles.view(np.int64), offsets)]

        row_hash = xxhash64("doc_id", "text_hash").alias("row")
        candidate_keys = self.scratch.store(
            self.classes.select("fingerprint", row_hash, inline("needs"))
            .groupBy("fingerprint", "member", "units")
            .agg(F.min("row").alias("row"))
            .join(count_free_units(texts, shingle_words, self.bands), "member", "left")
            .filter(coalesce("free", lit(0)) < col("units"))
            .select("row")
        )
        hashed = texts.withColumn("text_hash", xxhash64("text")).select(
            row_hash, "text"
        )
        candidates = prefilter_for_join(hashed, candidate_keys, "row").join(
            candidate_keys, "row", "left_semi"
        )
        schema = "fingerprint binary, shingles array<long>"
        return (
            with_text_columns(candidates, "text", shingle_batch, schema)
            .select("fingerprint", "shingles")
            .dropDuplicates(["fingerprint"])
            .withColumn("node", monotonically_increasing_id())
        )

    def _blocks(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self.block_shingles)

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Pair every block of a group's ``leading`` members with every block of all its members."""
        grid_shapes = members.groupBy("anchor").agg(
            self._blocks(when(col("leading"), _set_weight())).alias("rows"),
            self._blocks(_set_weight()).alias("columns"),
        )
        grid_shapes = self.scratch.store(grid_shapes.filter(col("rows") > 0))
        block_idx = {
            axis: pmod(xxhash64("node"), col(axis)) for axis in ("rows", "columns")
        }

        def assign_tiles(
            axis: str, tile_id_fn: Callable[[Column], Column], is_left: bool
        ) -> Column:
            side_flags = lit(is_left).alias("left"), lit(not is_left).alias("right")
            blocks = sequence(lit(0), col(axis) - 1)
            return transform(
                blocks,
                lambda block: struct(tile_id_fn(block).alias("tile"), *side_flags),
            )

        left_tiles = assign_tiles(
            "columns", lambda block: block_idx["rows"] * col("columns") + block, True
        )
        right_tiles = assign_tiles(
            "rows", lambda block: block * col("columns") + block_idx["columns"], False
        )
        assignments = when(col("leading"), concat(left_tiles, right_tiles)).otherwise(
            right_tiles
        )
        with_grid = join_dimension(
            members, grid_shapes, "anchor", spread_by="node", how="inner"
        )
        return with_grid.select("anchor", "node", inline(assignments))

    def _verify(self, tiles: DataFrame, *, forest: bool) -> DataFrame:
        """Return each tile's similar ``left``/``right`` pairs, or a spanning forest of them."""
        threshold = self.bands.least

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("fingerprint")
            side_masks = tile["left"].to_numpy(), tile["right"].to_numpy()
            src, dst = find_similar_pairs(
                *flatten_lists(tile["shingles"]), *side_masks, threshold
            )
            if forest:
                root = label_components(len(tile), src, dst)
                src = np.flatnonzero(root != np.arange(len(tile)))
                dst = root[src]
            fingerprints = tile["fingerprint"]
            endpoints = np.minimum(src, dst), np.maximum(src, dst)
            return pa.table(
                [fingerprints.take(indices) for indices in endpoints], ["one", "other"]
            )

        with_shingles = tiles.join(self.sets, "node").drop("node")
        return with_shingles.groupBy("anchor", "tile").applyInArrow(
            verify_tile, "one binary, other binary"
        )

    def all_links(self) -> DataFrame:
        tiles = self._tiles(self.groups.withColumnRenamed("probing", "leading"))
        return (
            self._verify(tiles, forest=False)
            .filter(col("one") < col("other"))
            .distinct()
        )

    def components(self) -> DataFrame:
        """Map each matched fingerprint (``node``) to the smallest in its component (``root``)."""
        block_counts = self.groups.groupBy("anchor").agg(
            self._blocks(_set_weight()).alias("blocks")
        )
        large_groups = self.scratch.store(block_counts.filter(col("blocks") > 1))
        members = join_dimension(self.groups, large_groups, "anchor", spread_by="node")
        within_blocks = members.select(
            "anchor",
            "node",
            pmod(xxhash64("anchor", "node"), coalesce("blocks", lit(1))).alias("tile"),
            col("probing").alias("left"),
            lit(True).alias("right"),
        )
        roots = connected_components(
            self._verify(within_blocks, forest=True), "one", "other"
        )
        if large_groups.isEmpty():
            return roots
        cross_block_members = self._unsettled(members.filter(col("blocks") > 1), roots)
        cross_block_edges = self._verify(self._tiles(cross_block_members), forest=True)
        return connected_components(cross_block_edges.union(roots), "one", "other")

    def _reach(self, nodes: DataFrame) -> DataFrame:
        """Compute each set's ``reach``, an upper bound on the size of any set similar to it.

        Shingles unique to a set cannot be in an intersection and count against the allowed difference.
        """
        sets = self.sets.join(nodes, "node", "left_semi")
        threshold = self.bands.least
        exclusive_counts = count_exclusive_keys(
            sets.select("node", explode("shingles").alias("key")), "node", "own"
        )
        n_shared = col("size") - coalesce("own", lit(0))
        max_size_sum = floor(
            n_shared
            * (threshold.numerator + threshold.denominator)
            / threshold.numerator
        )
        return (
            sets.select("node", "fingerprint", size("shingles").alias("size"))
            .join(exclusive_counts, "node", "left")
            .select("node", "fingerprint", (max_size_sum - col("size")).alias("reach"))
        )

    def _unsettled(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Flag as ``leading`` the members that must still be compared with their whole group.

        Any missing edge has a probing endpoint and an endpoint outside the group's largest
        component. Either set of members is sufficient, so the one with less total weight is used.
        """
        members = self.scratch.store(members)
        with_size_bounds = members.join(self._reach(members.select("node")), "node")
        labelled = self.scratch.store(
            with_size_bounds.join(
                roots.toDF("fingerprint", "root"), "fingerprint", "left"
            )
            .withColumn("root", coalesce("root", "fingerprint"))
            .drop("fingerprint")
        )
        group_stats = (
            labelled.groupBy("anchor", "root")
            .agg(
                F.sum(_set_weight()).alias("weight"),
                F.sum(when(col("probing"), _set_weight())).alias("probing"),
                F.min("size").alias("smallest"),
            )
            .groupBy("anchor")
            .agg(
                max_by("root", "weight").alias("core"),
                (F.sum("probing") < F.sum("weight") - F.max("weight")).alias(
                    "few_probes"
                ),
                F.min("smallest").alias("smallest"),
            )
        )
        outside_largest = col("root") != col("core")
        is_unresolved = when(col("few_probes"), col("probing")).otherwise(
            outside_largest
        )
        needs_comparison = is_unresolved & (col("reach") >= col("smallest"))
        with_stats = join_dimension(
            labelled, self.scratch.store(group_stats), "anchor", spread_by="node"
        )
        return with_stats.select(
            "anchor", "node", "size", needs_comparison.alias("leading")
        )


def _select_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(col(key).alias("doc_id"), col(text).alias("text"))


def _assign_components(
    texts: DataFrame, shingle_words: int, similarity: float, block_shingles: int
) -> DataFrame:
    """Return each row's ``n_shingles`` and component label ``group`` (null without shingles)."""
    spark = texts.sparkSession
    with Scratch(spark, "jaccard") as scratch, shuffle_cleanup(spark):
        stages = _JoinStages(texts, shingle_words, similarity, block_shingles, scratch)
        with_roots = with_lookup(
            stages.classes, "root", col("fingerprint"), stages.components()
        )
        group = when(col("n_shingles") > 0, coalesce("root", "fingerprint"))
        labelled = with_roots.select(
            "doc_id", "text_hash", "n_shingles", group.alias("group")
        )
        return materialize(labelled, "jaccard-groups")


def jaccard_components(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id``, its component's smallest key.

    Two rows match if the Jaccard similarity of their ``shingle_words``-word shingles, over the full
    text, is at least ``similarity``. A text that is null or has no words has no shingles and matches
    nothing. Every row is evaluated on its own text and returned, including duplicate keys and
    duplicate rows. A row with a null key matches like any other, and its component id is null
    only if its component has no non-null key. Other columns are ignored.
    """
    labelled = _assign_components(
        _select_texts(docs, key, text), shingle_words, similarity, block_shingles
    )
    min_ids = (
        labelled.filter(col("group").isNotNull()).groupBy("group").agg(F.min("doc_id"))
    )
    return with_lookup(labelled, "first", col("group"), min_ids).select(
        col("doc_id").alias(key),
        "n_shingles",
        coalesce("first", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Deduplicate to one row per component of ``jaccard_components``, preserving all columns.

    The row with the smallest key is kept, with nulls sorted last. Texts without words are all
    kept, except that rows with the same key and text are always deduplicated.
    """
    labelled = _assign_components(
        _select_texts(docs, key, text), shingle_words, similarity, BLOCK_SHINGLES
    )
    row_key = concat_ws(":", "text_hash", "doc_id")
    singleton_key = when(col("group").isNull(), row_key)
    join_key_col = unique_column_name(docs, "identity")
    row_number_col = unique_column_name(docs, "copy")
    representatives = labelled.groupBy("group", singleton_key).agg(
        min_by(row_key, struct(isnull("doc_id"), "doc_id", "text_hash")).alias(
            join_key_col
        )
    )
    # A plain string key lets the window and the join share a single shuffle of the texts.
    join_key = concat_ws(":", xxhash64(text), key)
    return (
        docs.withColumn(join_key_col, join_key)
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(join_key_col).orderBy(key)),
        )
        .filter(col(row_number_col) == 1)
        .join(representatives.select(join_key_col), join_key_col)
        .drop(join_key_col, row_number_col)
    )


def jaccard_join(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarityJoin:
    """Return all similar pairs. See ``jaccard_components`` for matching rules and edge cases.

    Near-duplicates of one text mostly all match each other, so the number of pairs grows
    quadratically. Prefer ``jaccard_components`` when connected components are enough.
    """
    spark = docs.sparkSession
    with Scratch(spark, "jaccard") as scratch, shuffle_cleanup(spark):
        stages = _JoinStages(
            _select_texts(docs, key, text),
            shingle_words,
            similarity,
            block_shingles,
            scratch,
        )
        members = stages.classes.select(
            col("doc_id").alias(key), "n_shingles", "fingerprint"
        )
        links = materialize(stages.all_links(), "links")
        return SimilarityJoin(materialize(members, "classes"), links)

"""Candidate generation for the Jaccard join. See ``segments`` for the algorithm.

Filtering takes two passes. The first indexes only the segment subsets of all documents, and prunes
every set that has a single-unit allocation with no candidates. The second builds the full inverted
index, including one-deletion neighbourhoods, for the remaining sets.

Candidate pairs are never enumerated. The smallest set id under each index key is its *anchor*, and
the output assigns sets to each anchor's candidate group. Near-duplicates of one text would co-occur
under many anchors, so each group is merged into the smallest anchor that its probing sets probe.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    shiftright,
    struct,
    when,
)

from starmart.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    flatten_lists,
    iter_batch_ranges,
    texts_to_bytes,
)
from starmart.llm.frames import TEXT_BATCH_BYTES
from starmart.llm.segments import SizeBands, allocate_units, empty_subset_signatures
from starmart.llm.shingles import compute_fingerprints, build_shingle_sets
from starmart.operators.joins import join_dimension
from starmart.runtime import Scratch

REQUIRED_UNITS_SCHEMA = "array<struct<member long, units long>>"
# Even disjoint sets collide on empty subsets, so those posting lists are probed as a last resort.
EMPTY_SUBSET_PENALTY = 1e9


def _member_ids(
    fingerprints: np.ndarray, rows: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    """Derive ids from set content and band, so exact duplicates are not each other's candidates."""
    return fingerprints[rows, 0].view(np.int64) + bands


def compute_required_units(
    fingerprints: np.ndarray, sizes: np.ndarray, bands: SizeBands
) -> pa.Array:
    """Return the number of units that each set must allocate in each of its size bands."""
    rows, band = bands.members(sizes)
    columns = [_member_ids(fingerprints, rows, band), bands.units(sizes[rows], band)]
    entries = pa.StructArray.from_arrays(columns, ["member", "units"])
    return to_list_array(
        entries, sizes_to_offsets(np.bincount(rows, minlength=len(sizes)))
    )


def count_exclusive_keys(
    entries: DataFrame, owner_col: str, count_col: str
) -> DataFrame:
    """Count the keys unique to each ``owner_col`` value. Partial aggregation handles hot keys."""
    return (
        entries.groupBy("key")
        .agg(F.min(owner_col).alias(owner_col), F.max(owner_col).alias("last"))
        .filter(col(owner_col) == col("last"))
        .groupBy(owner_col)
        .agg(count("*").alias(count_col))
    )


def count_free_units(
    texts: DataFrame, shingle_words: int, bands: SizeBands
) -> DataFrame:
    """Count the non-empty subsets unique to each ``member``, in the ``free`` column."""

    def generate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_batch_ranges(
                texts_to_bytes(batch["text"])[1], TEXT_BATCH_BYTES
            ):
                sets = build_shingle_sets(batch["text"][start:stop], shingle_words)
                segmented = bands.cut(*sets)
                member_ids = _member_ids(
                    compute_fingerprints(*sets),
                    segmented.member_row,
                    segmented.member_band,
                )
                non_empty = segmented.segment_size > 0
                keys = segmented.signature[non_empty].view(np.int64)
                yield pa.record_batch(
                    {
                        "key": keys,
                        "member": member_ids[segmented.segment_member[non_empty]],
                    }
                )

    subsets = texts.select("text").mapInArrow(generate_subsets, "key long, member long")
    return count_exclusive_keys(subsets, "member", "free")


def _build_index_entries(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Index each subset and its one-deletion variants (``deleted``) by signature (``key``).

    ``member`` is ``2 * node`` in the set's own size band and ``2 * node + 1`` in the band below.
    """

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_batch_ranges(
                flatten_lists(batch["shingles"])[1], TEXT_BATCH_BYTES // 8
            ):
                shingles, offsets = flatten_lists(batch["shingles"][start:stop])
                segmented = bands.cut(shingles.view(np.uint64), offsets)
                sizes = np.diff(offsets)[segmented.member_row]
                nodes = batch["node"].to_numpy()[start + segmented.member_row]
                member_ids = 2 * nodes + bands.band_of(sizes) - segmented.member_band
                segment_idx = np.concatenate(
                    [np.arange(len(segmented.signature)), segmented.token_segment]
                )
                keys = segmented.signature[segment_idx]
                keys[len(segmented.signature) :] -= segmented.token
                columns = {
                    "key": keys.view(np.int64),
                    "segment": segmented.segment_number[segment_idx],
                    "deleted": np.arange(len(keys)) >= len(segmented.signature),
                    "member": member_ids[segmented.segment_member[segment_idx]],
                    "size": sizes[segmented.segment_member[segment_idx]],
                }
                yield pa.record_batch(columns)

    schema = "key long, segment long, deleted boolean, member long, size long"
    return sets.select("node", "shingles").mapInArrow(generate_entries, schema)


def _choose_probes(members: pa.RecordBatch, bands: SizeBands) -> pa.RecordBatch:
    """Allocate each member's units based on ``hits``, its index entries that match another set's.

    Returns the posting lists that each member probes and those it is indexed in. Each key has two
    lists: ``key`` for whole subsets and ``~key`` for deletion variants. Every similar pair is found
    from both sides, so a member with no probes has no match and is omitted.
    ``home`` is the smallest anchor that the member probes.
    """
    hits = members["hits"].flatten()
    row = members["hits"].value_parent_indices().to_numpy()
    key, anchor, deleted, segment_number, n_whole, n_deleted = (
        hits.field(name).to_numpy(zero_copy_only=False)
        for name in ("key", "anchor", "deleted", "segment", "n_whole", "n_deleted")
    )
    member_ids = members["member"].to_numpy()
    sizes = members["size"].to_numpy()
    band = bands.band_of(sizes) - (member_ids & 1)
    segment_keys, segment_idx = np.unique(
        row << 32 | segment_number, return_inverse=True
    )
    is_empty = key == empty_subset_signatures(band[row], segment_number).view(np.int64)
    cost_factor = np.where(is_empty, EMPTY_SUBSET_PENALTY, 1)
    units = allocate_units(
        segment_keys >> 32,
        np.bincount(segment_idx, cost_factor * np.where(deleted, 0, n_whole - 1)),
        np.bincount(segment_idx, cost_factor * np.where(deleted, n_whole, n_deleted)),
        2 * bands.segments[band] - bands.units(sizes, band),
    )[segment_idx]

    probes_whole = np.where(deleted, units == 2, (units >= 1) & (n_whole > 1))
    probes_deleted = ~deleted & (units == 2) & (n_deleted > 0)
    is_probe = probes_whole | probes_deleted
    group_key = np.unique(anchor, return_inverse=True)[1] * len(members) + row
    is_indexed = np.isin(row, row[is_probe]) & ~np.isin(group_key, group_key[is_probe])
    roles = [
        (probes_whole, key),
        (probes_deleted, ~key),
        (is_indexed, np.where(deleted, ~key, key)),
    ]
    selected = np.concatenate([np.flatnonzero(mask) for mask, _ in roles])
    min_anchor = np.full(len(members), np.iinfo(np.int64).max)
    np.minimum.at(min_anchor, row[is_probe], anchor[is_probe])
    columns = {
        "list": np.concatenate([list_ids[mask] for mask, list_ids in roles]),
        "anchor": anchor[selected],
        "node": member_ids[row[selected]] >> 1,
        "size": sizes[row[selected]],
        "probing": is_probe[selected],
        "home": min_anchor[row[selected]],
    }
    return pa.record_batch(columns)


def build_candidate_groups(
    sets: DataFrame, bands: SizeBands, scratch: Scratch
) -> DataFrame:
    """Return ``anchor``, ``node``, ``size`` and ``probing`` rows for materialized shingle sets.

    Any two similar sets share some anchor's group in which at least one of them is probing.
    Posting lists use plain shuffle joins on narrow rows, relying on Spark to split skewed keys.
    """
    entries = _build_index_entries(sets, bands)
    key_stats = scratch.store(
        entries.groupBy("key")
        .agg(
            count_if(~col("deleted")).alias("n_whole"),
            count_if("deleted").alias("n_deleted"),
            shiftright(F.min("member"), 1).alias("anchor"),
        )
        .filter((col("n_whole") > 0) & (col("n_whole") + col("n_deleted") > 1))
    )
    hit = struct("key", "anchor", "deleted", "segment", "n_whole", "n_deleted")
    postings = scratch.store(
        entries.join(key_stats, "key")
        .repartition("member")
        .groupBy("member", "size")
        .agg(collect_list(hit).alias("hits"))
        .mapInArrow(
            lambda batches: (_choose_probes(batch, bands) for batch in batches),
            "list long, anchor long, node long, size long, probing boolean, home long",
        )
    )
    probes = postings.filter("probing")
    probed_lists = scratch.store(probes.select("list").distinct())
    matches = postings.filter(~col("probing")).join(probed_lists, "list", "left_semi")
    members = scratch.store(
        probes.unionByName(matches)
        .groupBy("anchor", "node", "size")
        .agg(F.min(when(col("probing"), col("home"))).alias("home"))
    )
    anchor_mapping = scratch.store(
        members.groupBy("anchor").agg(F.min("home").alias("merged"))
    )
    return scratch.store(
        join_dimension(members, anchor_mapping, "anchor", spread_by="node")
        .groupBy(col("merged").alias("anchor"), "node", "size")
        .agg(bool_or(isnotnull("home")).alias("probing"))
    )

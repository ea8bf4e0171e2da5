"""Near-duplicate detection with b-bit MinHash LSH, without enumerating all pairs in a bucket.

1. Compute a packed signature and LSH band buckets for each document. Deduplicate identical shingle sets.
2. The smallest id in a bucket is its *pivot*, and all buckets with the same pivot form a *neighbourhood*.
   Near-duplicates share dozens of buckets, but few neighbourhoods.
3. Partition neighbourhoods into blocks of bounded size. A task processes one *tile* (one or two blocks)
   and estimates similarities from the signatures. Text is fetched only for documents with a candidate
   match. Edges are verified on the full shingle sets, and each tile returns a spanning forest of them.
4. This resolves every single-block neighbourhood and nearly all of a large near-duplicate cluster. In larger
   neighbourhoods, compare documents outside the main component against every block, so no edge is missed.

The last step would be quadratic when many dissimilar documents share a passage. So if more than a few
blocks lie outside the main component, an exact filter first prunes documents that share too few shingles
with other components to reach the threshold.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from retail_marts.functions.frames import broadcast_if_few
from retail_marts.graphs.components import connected_components
from retail_marts.llm.batches import (
    Batches,
    list_array,
    unpack_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_group,
)
from retail_marts.llm.minhash import MinHash
from retail_marts.sources.paths import ScratchFolder, SharedPath, materialize

BLOCK_DOCUMENTS = 800
# A document with more shingles than this counts as several documents towards the block size.
SHINGLES_PER_PLACE = 1000
# One in this many documents is replicated to a second block, to connect the blocks of a neighbourhood.
VISITORS = 16
# With up to this many blocks outside the main component, comparing them to all blocks is cheaper than reading texts.
FEW_BLOCKS = 4

TILE = ("pivot", "low_block", "high_block")
SIGNED = "doc_id bigint, n_shingles bigint, set_digest binary, signature array<bigint>, buckets array<bigint>"


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest id in its connected component) and `kept`.

    Only `doc_id` and the full `text` are read. A null or blank text matches nothing. A row with a null
    id also matches nothing; it is kept and has a null component. Rows that share an id are treated as one
    document and get the same result. Empty input gives empty output. `block_documents` bounds memory
    per task and does not affect the result.
    """
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    with ScratchFolder(documents.sparkSession, "near-duplicates") as scratch:
        signatures = (scratch / "signed").hold(
            map_batches(texts, partial(_compute_signatures, minhash), SIGNED)
        )
        members = (scratch / "members").hold(
            _find_candidate_members(signatures, scratch)
        )
        components = _cluster_members(members, texts, minhash, block_documents, scratch)

        digest_labels = _with_labels(members, components).select("set_digest", "label")
        labelled = signatures.join(
            (scratch / "classes").hold(digest_labels), "set_digest", "left"
        )
        component = when(col("doc_id").isNotNull(), coalesce("label", "doc_id"))
        rows = materialize(
            labelled.select("doc_id", "n_shingles", component.alias("component_id")),
            "near-duplicates",
        )
    return _merge_components_by_id(rows).withColumn(
        "kept", expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep only the rows of the document with the smallest id in each component, preserving all columns."""
    duplicate_ids = broadcast_if_few(
        find_near_duplicates(documents, minhash).filter("NOT kept").select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_candidate_members(signatures: DataFrame, scratch: SharedPath) -> DataFrame:
    """Return one row per distinct shingle set that shares a bucket with another row, with those buckets' `pivots`."""
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    doc_buckets = eligible.select("doc_id", explode("buckets").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    # Materialize first: Spark's skew join optimization only applies to a join of two plain shuffles.
    shared_buckets = (scratch / "buckets").hold(buckets.filter("size > 1").drop("size"))
    pivots = (
        doc_buckets.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(collect_set("pivot").alias("pivots"))
    )
    first_doc = min_by(
        struct("doc_id", "n_shingles", "signature", "pivots"), "doc_id"
    ).alias("first")
    return (
        eligible.join(pivots, "doc_id")
        .groupBy("set_digest")
        .agg(first_doc)
        .select("set_digest", "first.*")
    )


def _cluster_members(
    members: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_size: int,
    scratch: SharedPath,
) -> DataFrame:
    """Return the connected `component` of every member (`node`) that has a verified edge."""
    # Two members with the same minimum pivot are compared only in that pivot's neighbourhood.
    min_pivot = array_min("pivots")
    memberships = members.withColumn("pivot", explode("pivots")).select(
        "pivot",
        "doc_id",
        "n_shingles",
        "signature",
        when(min_pivot == col("pivot"), col("doc_id"))
        .otherwise(min_pivot)
        .alias("home"),
        (ceil(col("n_shingles") / SHINGLES_PER_PLACE) / block_size).alias("load"),
    )
    block_counts = memberships.groupBy("pivot").agg(ceil(F.sum("load")).alias("blocks"))
    multi_block = (scratch / "large").hold(block_counts.filter("blocks > 1"))
    components = connected_components(
        _find_verified_edges(
            _build_block_tiles(memberships, multi_block),
            texts,
            minhash,
            scratch / "within",
        )
    )
    if multi_block.isEmpty():
        return components

    candidates = (scratch / "crowded").hold(
        _with_labels(memberships.join(multi_block, "pivot", "left_semi"), components)
    )
    unresolved = (scratch / "unsettled").hold(
        _find_unresolved_neighbourhoods(candidates)
    )
    hot_pivots = unresolved.filter(col("other_blocks") > FEW_BLOCKS)
    if not hot_pivots.isEmpty():
        candidates = (scratch / "hopeful").hold(
            _prune_low_overlap_members(candidates, hot_pivots, texts, minhash, scratch)
        )
        unresolved = (scratch / "still-unsettled").hold(
            _find_unresolved_neighbourhoods(candidates)
        )
    if unresolved.isEmpty():
        return components
    tiles = _crossing_tiles(candidates, unresolved)
    cross_edges = (scratch / "bridges").hold(
        _find_verified_edges(tiles, texts, minhash, scratch / "across")
    )
    return (
        components
        if cross_edges.isEmpty()
        else _merge_components(components, connected_components(cross_edges))
    )


def _merge_components(components: DataFrame, label_components: DataFrame) -> DataFrame:
    """Merge components whose labels are connected in `label_components`, including previously isolated nodes."""
    joined = components.toDF("member", "node").join(label_components, "node", "left")
    return label_components.union(
        joined.select("member", coalesce("component", "node"))
    ).distinct()


def _merge_components_by_id(rows: DataFrame) -> DataFrame:
    """Merge components that share a `doc_id`."""
    flagged_ids = rows.groupBy("doc_id").agg(
        expr("min(component_id) < max(component_id) AS torn")
    )
    conflicting_ids = flagged_ids.filter("torn")
    if conflicting_ids.isEmpty():
        return rows
    merged = connected_components(
        rows.join(conflicting_ids, "doc_id", "left_semi").select(
            "doc_id", "component_id"
        )
    )
    joined = rows.join(merged.toDF("component_id", "united"), "component_id", "left")
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(united, component_id) AS component_id"
    )


def _with_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return labelled.withColumn("label", coalesce("label", "doc_id"))


def _draw(choices: Column | int, salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "pivot", "doc_id"), choices)


def _build_block_tiles(memberships: DataFrame, multi_block: DataFrame) -> DataFrame:
    """Build one tile per block, including a few documents replicated from other blocks."""
    n_blocks = coalesce("blocks", lit(1))
    replica_block = when(_draw(VISITORS, "visitor") == 0, _draw(n_blocks, "visit"))
    block_ids = array_distinct(
        array_compact(array(_draw(n_blocks, "block"), replica_block))
    )
    tiles = memberships.join(multi_block, "pivot", "left").withColumn(
        "low_block", explode(block_ids)
    )
    return tiles.withColumns(
        {"high_block": col("low_block"), "label": col("doc_id"), "side": col("doc_id")}
    )


def _find_unresolved_neighbourhoods(crowded: DataFrame) -> DataFrame:
    """Find multi-block neighbourhoods that still contain several components.

    Each row has the label of the main (largest) component and the block counts for it and for the rest.
    """
    loads = crowded.groupBy("pivot", "label").agg(F.sum("load").alias("load"))
    block_counts = loads.groupBy("pivot").agg(
        max_by("label", struct("load", "label")).alias("main_label"),
        ceil(F.max("load")).alias("main_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
    )
    return block_counts.filter("other_blocks > 0")


def _prune_low_overlap_members(
    crowded: DataFrame,
    hot_pivots: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    scratch: SharedPath,
) -> DataFrame:
    """Drop members of `hot_pivots` neighbourhoods that share too few shingles with all other components combined."""
    members = (
        crowded.join(hot_pivots, "pivot", "left_semi")
        .select("doc_id", "label")
        .distinct()
    )
    members = (scratch / "contested").hold(members)
    schema = "doc_id bigint, label bigint, shingles array<bigint>"
    sets = map_batches(
        members.join(_lookup_texts(members, texts), "doc_id"),
        partial(_with_shingles, minhash),
        schema,
    )
    shingles = (
        (scratch / "sets")
        .hold(sets)
        .selectExpr("*", "size(shingles) AS size", "explode(shingles) AS shingle")
    )

    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("shared")
    )
    shared = shingles.join(
        (scratch / "shared").hold(shingle_flags.filter("shared")),
        "shingle",
        "left_semi",
    )
    overlap_flags = shared.groupBy("doc_id").agg(
        expr(f"100 * count(*) >= {minhash.percent}L * min(size) AS enough")
    )
    candidates = crowded.join(hot_pivots, "pivot", "left_semi").join(
        overlap_flags.filter("enough"), "doc_id", "left_semi"
    )
    return crowded.join(hot_pivots, "pivot", "left_anti").unionByName(candidates)


def _crossing_tiles(crowded: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Build tiles pairing each block outside the main component with every block, skipping main-to-main pairs."""
    is_main = col("label") == col("main_label")
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    replicated = crowded.join(unsettled, "pivot").select(
        "*",
        when(is_main, n_other + _draw(n_main, "block"))
        .otherwise(_draw(n_other, "block"))
        .alias("block"),
        explode(
            sequence(lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1)
        ).alias("facing"),
    )
    return replicated.withColumns(
        {
            "low_block": least("block", "facing"),
            "high_block": greatest("block", "facing"),
            "side": expr("if(block = facing, doc_id, block)"),
        }
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash, folder: SharedPath
) -> DataFrame:
    """Find edges between the labels in each tile: filter candidates by signature, then verify them on their texts."""

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition(*TILE).sortWithinPartitions(*TILE)

    tiles = tiles.select(
        *TILE, "doc_id", "label", "home", "side", "n_shingles", "signature"
    )
    candidates = folder.hold(
        map_batches(
            partition_by_tile(tiles),
            partial(_filter_by_signature, minhash),
            tiles.schema,
        )
    )
    with_texts = partition_by_tile(
        candidates.join(_lookup_texts(candidates, texts), "doc_id")
    )
    return map_batches(with_texts, partial(_confirm, minhash), "a bigint, b bigint")


def _lookup_texts(materialized: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_few(materialized.select("doc_id")), "doc_id", "left_semi"
    ).distinct()


def _with_shingles(minhash: MinHash, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.drop_columns("text").append_column(
            "shingles", list_array(*minhash.shingle_sets(batch["text"]))
        )


def _compute_signatures(minhash: MinHash, batches: Batches) -> Batches:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

    for batch in batches:
        offsets, shingles = minhash.shingle_sets(batch["text"])
        minima = minhash.minima(offsets, shingles)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "set_digest": pa.array(digests, pa.binary()),
                "signature": to_list_array(minhash.pack(minima)),
                "buckets": to_list_array(minhash.band_keys(minima)),
            }
        )


def _iter_candidate_pairs(
    minhash: MinHash, batch: pa.RecordBatch, tile_offsets: np.ndarray
):
    """Yield a row slice and a boolean matrix of pairs to verify for each tile that has an eligible pair."""
    min_estimate = minhash.least_estimate()
    signatures = unpack_list_array(batch["signature"])[1].reshape(batch.num_rows, -1)
    sizes = batch["n_shingles"].to_numpy()
    group_keys = np.stack(
        [batch[name].to_numpy() for name in ("label", "home", "side")]
    )
    for start, end in pairwise(tile_offsets.tolist()):
        if end - start > 1:
            tile = slice(start, end)
            size_mask = 100 * sizes[tile, None] >= minhash.percent * sizes[tile]
            eligible = (
                (group_keys[:, tile, None] != group_keys[:, None, tile]).all(axis=0)
                & size_mask
                & size_mask.T
            )
            if eligible.any():
                yield tile, eligible & (
                    minhash.estimates(signatures[tile]) >= min_estimate
                )


def _filter_by_signature(minhash: MinHash, batches: Batches) -> Batches:
    for batch, tile_offsets in rebatch_by_group(batches, TILE):
        has_candidate = np.zeros(batch.num_rows, bool)
        for tile, pairs in _iter_candidate_pairs(minhash, batch, tile_offsets):
            has_candidate[tile] = pairs.any(axis=1)
        yield batch.filter(has_candidate)


def _confirm(minhash: MinHash, batches: Batches) -> Batches:
    for batch, tile_offsets in rebatch_by_group(_with_shingles(minhash, batches), TILE):
        old_labels = batch["label"].to_numpy()
        new_labels = old_labels.copy()
        for tile, pairs in _iter_candidate_pairs(minhash, batch, tile_offsets):
            _merge_labels(
                minhash,
                new_labels[tile],
                pairs,
                *unpack_list_array(batch["shingles"][tile]),
            )
        yield pa.record_batch({"a": old_labels, "b": new_labels}).filter(
            old_labels != new_labels
        )


def _merge_labels(
    minhash: MinHash,
    labels: np.ndarray,
    pairs: np.ndarray,
    offsets: np.ndarray,
    shingles: np.ndarray,
):
    """Assign rows joined by a verified edge their minimum label, in place. Skip pairs that are already connected."""
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    sizes = np.diff(offsets)
    # Shingles unique to one row cannot be in an overlap. This bound prunes most pairs that only share boilerplate.
    shared_counts = np.add.reduceat(
        doc_freq[shingle_ids] > 1, offsets[:-1], dtype=np.int64
    )
    last_seen_row = np.full(len(doc_freq), -1, np.int32)
    for row in range(len(labels) - 1):
        candidates = (
            np.flatnonzero(pairs[row, row:] & (labels[row:] != labels[row])) + row
        )
        max_overlaps = np.minimum(shared_counts[row], shared_counts[candidates])
        candidates = candidates[
            minhash.reaches_threshold(max_overlaps, sizes[row], sizes[candidates])
        ]
        if len(candidates):
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            in_row = (
                last_seen_row[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            overlaps = np.add.reduceat(
                in_row, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            to_merge = labels[
                [
                    row,
                    *candidates[
                        minhash.reaches_threshold(
                            overlaps, sizes[row], sizes[candidates]
                        )
                    ],
                ]
            ]
            labels[np.isin(labels, to_merge)] = to_merge.min()

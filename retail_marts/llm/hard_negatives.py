"""Mine hard negatives: for each anchor-positive pair, find rows with other labels that score just below the positive.

Each positive defines a score window with its own score as the upper bound. An anchor's windows overlap, but their
upper bounds divide the score range into disjoint slots, and each window spans its own slot and those below it.
A task therefore keeps only the top k rows per slot, regardless of how many positives share them. Task results are
merged, and each window takes the top k rows from its own slot downward, subject to its lower bound.

Scores are exact integer inner products between every anchor and every row. They are computed in tiles of one
anchor block by one row block, both hash-partitioned by ID. This avoids broadcasting or collecting any table,
and prevents skew even when a third of the rows share a label or vector.

Rows with a null ID, label or vector, or a null or non-finite component, are excluded, as are pairs whose score
overflows a bigint and vectors whose scaled norm exceeds 2^50. Shorter vectors are treated as zero-padded.
Rows are deduplicated by ID, keeping the smallest by label and vector. Score ties are broken by the smaller ID.
Empty input returns no rows, and only the ID, label and vector columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from retail_marts.functions.columns import not_null
from retail_marts.llm.batches import unpack_list_array, configure_workers
from retail_marts.sources.paths import ScratchFolder, materialize

VALUES_PER_BLOCK = 2**21
MAX_SCORES_PER_BATCH = 2**20
# Up to this bound, a double-precision product is accurate enough to tell whether the exact one fits in a bigint.
MAX_SQUARED_NORM = 2.0**100
# NO_SCORE sorts below all scores. Integers up to EXACT_IN_DOUBLES sum exactly as doubles, which multiply much faster.
NO_SCORE = np.iinfo(np.int64).min
EXACT_IN_DOUBLES = 2**52

CANDIDATE_COLUMNS = ("anchor_id", "slot", "score", "id")

# Maps (anchor batch, scores, row block) to the anchor index, row index and slot of each candidate.
Selector = Callable[
    [pa.Table, np.ndarray, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    scale: float = 256,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Mine triplets from rows of `vec_id`, an integer `label` and `embedding`, quantized as floor(scale * x).

    An anchor's positives are the top `positives` other rows with the same label. For each positive, return the
    top `negatives` rows with a different label that score between `lowest_percent` and 100 percent of its score.
    The output columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`. A positive that scores below 0 has no negatives because its score window is empty.
    """
    if min(positives, negatives) < 1 or not 0 <= lowest_percent <= 100:
        raise ValueError(
            "positives and negatives must be positive, and lowest_percent from 0 to 100"
        )
    with ScratchFolder(embeddings.sparkSession, "mining") as scratch:
        rows = (scratch / "rows").hold(
            _quantize_embeddings(embeddings, is_anchor, scale)
        )
        tiling = _Tiling.of(rows, values_per_block)
        anchors = rows.filter("is_anchor")
        top_positives = tiling.best_per_slot(
            anchors, partial(_select_positives, positives), positives
        )
        min_score = expr(
            f"bigint(ceil(CAST(score AS DECIMAL(20, 0)) * {lowest_percent} / 100))"
        )
        windows = (scratch / "windows").hold(
            top_positives.withColumn("lowest", min_score).filter("lowest <= score")
        )

        bounds = windows.groupBy(col("anchor_id").alias("id")).agg(
            sort_array(collect_set("score"), asc=False).alias("limits"),
            F.min("lowest").alias("lowest"),
        )
        slots = tiling.best_per_slot(
            anchors.join(bounds, "id"), _select_negatives_by_slot, negatives
        )
        return materialize(
            _top_k_per_window(windows, slots, negatives), "hard-negatives"
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # A null component makes the sum null. NaN and infinity also fail the comparison.
    is_valid = (
        aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x) < MAX_SQUARED_NORM
    )
    return (
        embeddings.select(
            col("vec_id").cast("bigint"), col("label").cast("bigint"), scaled, is_anchor
        )
        .toDF("id", "label", "scaled", "is_anchor")
        .filter(not_null("id", "label") & is_valid)
        .groupBy("id")
        .agg(
            expr(
                "min(struct(label, transform(scaled, x -> floor(x)) AS vector, is_anchor)) AS row"
            )
        )
        .select("id", "row.*")
    )


@dataclass(frozen=True)
class _Tiling:
    rows: DataFrame
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, values_per_block: int) -> _Tiling:
        """Size blocks to fit in a task, with at least one tile per shuffle partition."""
        n_rows, n_anchors, dim = rows.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        block_size = max(values_per_block // (dim or 1), 1)
        anchor_blocks = max(math.ceil(n_anchors / block_size), 1)
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            rows,
            anchor_blocks,
            math.ceil(max(n_rows / block_size, partitions / anchor_blocks)),
        )

    def best_per_slot(
        self, anchors: DataFrame, selector: Selector, k: int
    ) -> DataFrame:
        """Return the top `k` candidates per anchor and slot. Each tile, then each task, emits only its local top k."""
        configure_workers(anchors.sparkSession)
        anchor_side = _group_by_tile(
            anchors,
            ("anchor_block", self.anchor_blocks),
            ("row_block", self.row_blocks),
        )
        row_side = _group_by_tile(
            self.rows,
            ("row_block", self.row_blocks),
            ("anchor_block", self.anchor_blocks),
        )
        candidates = anchor_side.cogroup(row_side).applyInArrow(
            lambda anchor_block, row_block: _search_tile(
                anchor_block, row_block, selector, k
            ),
            ", ".join(f"{name} bigint" for name in CANDIDATE_COLUMNS),
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "id")
        )
        return (
            candidates.withColumn("place", rank).filter(col("place") <= k).drop("place")
        )


def _group_by_tile(
    rows: DataFrame, axis: tuple[str, int], other_axis: tuple[str, int]
) -> GroupedData:
    """Hash each row to a block on `axis`, replicate it across all blocks on `other_axis`, and group by tile."""
    bucketed = rows.withColumn(
        axis[0], pmod(xxhash64(lit(axis[0]), "id"), lit(axis[1])).cast("int")
    )
    exploded = bucketed.withColumn(
        other_axis[0], explode(sequence(lit(0), lit(other_axis[1] - 1)))
    )
    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    return exploded.select(
        *(col(name).alias(name) for name in exploded.columns)
    ).groupBy("anchor_block", "row_block")


def _search_tile(
    anchors: pa.Table, rows: pa.Table, selector: Selector, k: int
) -> pa.Table:
    results = [np.empty((len(CANDIDATE_COLUMNS), 0), np.int64)]
    rows = rows.sort_by("id")
    for batch, scores in _iter_score_batches(anchors, rows):
        anchor, row, slot = selector(batch, scores, rows)
        is_top_k = _top_k_per_group_mask(
            slot * batch.num_rows + anchor, scores[anchor, row], k
        )
        anchor = anchor[is_top_k]
        row = row[is_top_k]
        slot = slot[is_top_k]
        results.append(
            np.stack(
                [
                    batch["id"].to_numpy()[anchor],
                    slot,
                    scores[anchor, row],
                    rows["id"].to_numpy()[row],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=list(CANDIDATE_COLUMNS))


def _top_k_per_group_mask(groups: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` scores in each group, breaking ties by first occurrence.

    Each pass selects the highest remaining score in every group, which avoids sorting large slots.
    """
    remaining = scores.copy()
    n_groups = groups.max(initial=0) + 1
    for _ in range(k):
        group_max = np.full(n_groups, NO_SCORE)
        first_idx = np.full(n_groups, len(remaining))
        np.maximum.at(group_max, groups, remaining)
        tied = np.flatnonzero(remaining == group_max[groups])
        np.minimum.at(first_idx, groups[tied], tied)
        remaining[first_idx[first_idx < len(remaining)]] = NO_SCORE
    return remaining != scores


def _iter_score_batches(
    anchors: pa.Table, rows: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield anchor batches and their inner products with all rows, using `NO_SCORE` on bigint overflow."""
    if not (anchors.num_rows and rows.num_rows):
        return
    left = _pad_lists(anchors["vector"], 0)
    right = _pad_lists(rows["vector"], 0)
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim].T
    right_float = right.astype(float)
    norms = np.linalg.norm(right, axis=0)
    batch_size = max(MAX_SCORES_PER_BATCH // rows.num_rows, 1)
    for start in range(0, anchors.num_rows, batch_size):
        batch = left[start : start + batch_size]
        approx = batch.astype(float) @ right_float
        high_norm_rows = np.flatnonzero(
            np.linalg.norm(batch, axis=1).max() * norms >= EXACT_IN_DOUBLES
        )
        # Integer sums are exact unless they overflow, in which case they wrap far from the float approximation.
        wrapped = batch @ right[:, high_norm_rows]
        exact = np.where(
            np.abs(wrapped - approx[:, high_norm_rows]) < 2.0**63, wrapped, NO_SCORE
        )
        approx[:, high_norm_rows] = 0
        scores = approx.astype(np.int64)
        scores[:, high_norm_rows] = exact
        yield anchors.slice(start, batch_size), scores


def _select_positives(
    k: int, anchors: pa.Table, scores: np.ndarray, rows: pa.Table
) -> tuple[np.ndarray, ...]:
    is_positive = _pairwise_equal("label", anchors, rows) & ~_pairwise_equal(
        "id", anchors, rows
    )
    kth = max(rows.num_rows - k, 0)
    threshold = np.partition(np.where(is_positive, scores, NO_SCORE), kth, axis=1)[
        :, [kth]
    ]
    anchor, row = np.nonzero(is_positive & (scores >= threshold))
    return anchor, row, np.zeros_like(anchor)


def _select_negatives_by_slot(
    anchors: pa.Table, scores: np.ndarray, rows: pa.Table
) -> tuple[np.ndarray, ...]:
    """Assign negatives to slots. Slot n (1-based) covers scores up to the n-th highest bound and above the next."""
    upper = _pad_lists(anchors["limits"], NO_SCORE)
    lower = anchors["lowest"].to_numpy()[:, None]
    anchor, row = np.nonzero(
        ~_pairwise_equal("label", anchors, rows)
        & (scores <= upper[:, :1])
        & (scores >= lower)
    )
    return anchor, row, (upper[anchor] >= scores[anchor, row, None]).sum(axis=1)


def _pairwise_equal(column: str, anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    return anchors[column].to_numpy()[:, None] == rows[column].to_numpy()


def _pad_lists(lists: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    offsets, values = unpack_list_array(lists.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max()), fill_value, np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _top_k_per_window(windows: DataFrame, slots: DataFrame, k: int) -> DataFrame:
    """Return the top `k` negatives per score window. Slots are disjoint and descending, so merging is concatenation."""
    entry = struct("slot", (-col("score")).alias("minus_score"), "id")
    candidates = slots.groupBy("anchor_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    start_slot = dense_rank().over(
        Window.partitionBy("anchor_id").orderBy(desc("score"))
    )
    return (
        windows.withColumn("slot", start_slot)
        .join(candidates, "anchor_id")
        .selectExpr(
            "*",
            f"posexplode(slice(filter(entries, one -> one.slot >= slot), 1, {k})) AS (place, negative)",
        )
        .filter("-negative.minus_score >= lowest")
        .selectExpr(
            "anchor_id",
            "id AS positive_id",
            "place + 1 AS rank",
            "negative.id AS negative_id",
            "score AS positive_score",
            "-negative.minus_score AS negative_score",
        )
    )

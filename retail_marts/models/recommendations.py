"""Deal recommendations using item-based collaborative filtering.

Each used deal (`voter`) adds a weight (`vote`) to a candidate's score: the share of its customers who also used
the candidate. Popular candidates are down-weighted because they co-occur with everything.

A candidate's weights are stored in one row. Candidates are hash-partitioned into tiles and customers into blocks,
both of bounded size. Each task scores one block against one tile as a sparse matrix product, which avoids
materializing a row per (use, candidate) pair. Only each customer's top N per tile reach the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from retail_marts.functions.frames import union_by_name
from retail_marts.operators.affinity import (
    customer_deals,
    customers_per_deal,
    deal_pairs,
)
from retail_marts.sources.paths import materialize

# The pseudo-count added to each deal's customer count down-weights rare deals; the exponent penalizes popular ones.
SMOOTHING = 5
POPULARITY_EXPONENT = 0.3

# Weights are fixed-point integers at this scale, so sums and ties are exact.
SCORE_SCALE = 10**9
# A deal's weight for itself. It outweighs all positive weights, which excludes deals the customer already used.
EXCLUSION_PENALTY = -(2**56)

# Target number of weights per tile and uses per block, and the number of scores a task holds in memory per batch.
ENTRIES_PER_TASK, SCORES_AT_ONCE = 2**20, 2**17


def deal_recommendations(
    deal_uses: DataFrame,
    cutoff: date,
    n: int = 5,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return each customer's top `n` unused deals, ranked by `position`, based on uses before `cutoff`.

    Every unused deal is a candidate. Ties, including zero scores, are broken by descending
    customer count. `entries_per_task` controls task size and does not affect the result.
    """
    interactions = customer_deals(deal_uses.filter(col("date") < cutoff))
    observation = Observation()
    size_metrics = F.sum("customers").alias("uses"), F.sum(size("votes")).alias("votes")
    candidates = materialize(
        _build_candidate_scores(interactions).observe(observation, *size_metrics),
        "votes",
    )

    num_uses, num_weights = (observation.get[name] or 1 for name in ("uses", "votes"))
    num_partitions = int(
        interactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Equally sized blocks and tiles minimize replication while giving every partition a task.
    bucket_size = min(
        entries_per_task, math.sqrt(num_uses * num_weights / num_partitions)
    )
    num_blocks = math.ceil(num_uses / bucket_size)
    num_tiles = math.ceil(num_weights / bucket_size)
    blocks = interactions.select(
        "*",
        _hash_bucket("customer_id", num_blocks).alias("block"),
        _explode_buckets(num_tiles).alias("tile"),
    )
    tiles = candidates.select(
        "*",
        _explode_buckets(num_blocks).alias("block"),
        _hash_bucket("candidate", num_tiles).alias("tile"),
    )

    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), desc("customers"), "candidate"
    )
    return (
        blocks.groupBy("block", "tile")
        .cogroup(tiles.groupBy("block", "tile"))
        .applyInArrow(
            _make_tile_scorer(n),
            "candidate string, customers bigint, customer_id bigint, score bigint",
        )
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            expr("candidate AS pricing_code"),
        )
        .filter(col("position") <= n)
    )


def _build_candidate_scores(interactions: DataFrame) -> DataFrame:
    """Return one row per `candidate` deal with its `customers` count and `votes`, an array of (`voter`, `vote`)."""
    weight_sql = f"customers_both / (voter_customers + {SMOOTHING}) / pow(customers + {SMOOTHING}, {POPULARITY_EXPONENT})"
    symmetric_pairs_sql = "stack(2, code_a, customers_a, code_b, customers_b, code_b, customers_b, code_a, customers_a)"
    weights = (
        deal_pairs(interactions)
        .selectExpr(
            "customers_both",
            f"{symmetric_pairs_sql} AS (voter, voter_customers, candidate, customers)",
        )
        .selectExpr(
            "candidate",
            "customers",
            "voter",
            f"bigint(rint({weight_sql} * {SCORE_SCALE})) AS vote",
        )
    )
    exclusions = customers_per_deal(interactions).selectExpr(
        "pricing_code AS candidate",
        "customers",
        "pricing_code AS voter",
        f"{EXCLUSION_PENALTY} AS vote",
    )
    weight_list = collect_list(struct("voter", "vote")).alias("votes")
    return (
        union_by_name(weights, exclusions)
        .repartition("candidate")
        .groupBy("candidate", "customers")
        .agg(weight_list)
    )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _make_tile_scorer(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build an Arrow function that returns each customer's top `n` unused candidates for one block and tile."""

    # Nested functions are pickled by value, so this package need not be installed on the executors.
    def select_top_n(customer_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        row_idx = np.arange(len(customer_ids))
        results = [np.empty((3, 0), np.int64)]
        for _ in range(min(n, scores.shape[1])):
            top_idx = scores.argmax(axis=1)
            results.append(
                np.stack(
                    [customer_ids, top_idx, scores[row_idx, top_idx].astype(np.int64)]
                )
            )
            scores[row_idx, top_idx] = EXCLUSION_PENALTY
        return np.hstack(results)

    def score_tile(block: pa.Table, tile: pa.Table) -> pa.Table:
        block = block.sort_by("customer_id")
        tile = tile.sort_by([("customers", "descending"), ("candidate", "ascending")])

        # Sort by source deal (CSR layout) so that the weights for each use form a contiguous slice.
        weight_lists = tile["votes"].combine_chunks()
        deals = block["pricing_code"].combine_chunks().dictionary_encode()
        sources, weights = map(weight_lists.flatten().field, ("voter", "vote"))
        sources = pc.index_in(sources, deals.dictionary).fill_null(-1).to_numpy()
        order = np.argsort(sources)
        candidate_idx = weight_lists.value_parent_indices().to_numpy()[order]
        weights = weights.to_numpy()[order].astype(float)
        offsets = np.searchsorted(sources[order], np.arange(len(deals.dictionary) + 1))
        deal_idx = deals.indices.to_numpy()
        starts = offsets[deal_idx]
        lengths = np.diff(offsets)[deal_idx]

        # Sum the slices into a dense customer-by-candidate matrix in batches, never splitting a customer.
        customer_ids, first_rows, customer_idx = np.unique(
            block["customer_id"].to_numpy(), return_index=True, return_inverse=True
        )
        batch_starts = np.unique(
            first_rows * len(tile) // SCORES_AT_ONCE, return_index=True
        )[1]
        row_offsets = np.append(first_rows, len(block))
        results = [np.empty((3, 0), np.int64)]
        for start, end in pairwise([*batch_starts, len(customer_ids)]):
            batch = slice(row_offsets[start], row_offsets[end])
            shape = (end - start, len(tile))
            counts = lengths[batch]
            weight_idx = np.repeat(
                starts[batch] + counts - counts.cumsum(), counts
            ) + np.arange(counts.sum())
            flat_idx = (
                np.repeat((customer_idx[batch] - start) * len(tile), counts)
                + candidate_idx[weight_idx]
            )
            scores = np.bincount(
                flat_idx, weights[weight_idx], math.prod(shape)
            ).reshape(shape)
            results.append(select_top_n(customer_ids[start:end], scores))

        result_customer_ids, top_idx, top_scores = np.hstack(results)
        top_candidates = tile.select(["candidate", "customers"]).take(top_idx)
        return (
            top_candidates.append_column("customer_id", [result_customer_ids])
            .append_column("score", [top_scores])
            .filter(top_scores >= 0)
        )

    return score_tile

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from retail_marts.functions.frames import create_local_df
from retail_marts.llm.hard_negatives import mine_hard_negatives
from retail_marts.llm.tables import SCHEMAS, read_corpus_table
from tests.support import assert_same_rows, collect_tuples


def make_embeddings_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["embeddings"])


def reference_hard_negatives(
    rows, anchor_stride: int, positives=5, negatives=5, lowest_percent=80, scale=256
) -> list[tuple]:
    vectors = {
        vec_id: ([math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor_id, (anchor, label) in vectors.items():
        if anchor_id % anchor_stride:
            continue
        ranking = sorted(
            (-sum(a * b for a, b in zip(anchor, vectors[n][0])), n)
            for n in vectors
            if n != anchor_id
        )
        ranking = [(score, n) for score, n in ranking if abs(score) < 2**63]
        same_label = [(n, -score) for score, n in ranking if vectors[n][1] == label]
        other_label = [(n, -score) for score, n in ranking if vectors[n][1] != label]
        for pos_id, pos_score in same_label[:positives]:
            window = [
                (n, score)
                for n, score in other_label
                if lowest_percent * pos_score <= 100 * score <= 100 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, n, pos_score, score)
                for rank, (n, score) in enumerate(window, start=1)
            ]
    return [triplet for triplet in triplets if triplet[2] <= negatives]


def test_score_window_is_inclusive_and_extends_into_lower_buckets(spark):
    # The anchor is [1], so each row's score is its own value.
    pos_scores, neg_scores = {0: 1, 1: 100, 2: 90, 3: 90, 4: 0, 5: -10}, {
        10: 101,
        12: 100,
        11: 100,
        13: 80,
        14: 79,
        15: 72,
    }
    neg_scores |= {16: 71, 17: 0, 18: -9, 19: -10}
    rows = [
        (n, [score], label)
        for label, scores in enumerate((pos_scores, neg_scores))
        for n, score in scores.items()
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), col("vec_id") == 0, negatives=4, scale=1
    )
    expected = {1: [11, 12, 13], 2: [13, 14, 15], 3: [13, 14, 15], 4: [17]}
    assert_same_rows(
        triplets_df,
        [
            (0, p, rank, n, pos_scores[p], neg_scores[n])
            for p in expected
            for rank, n in enumerate(expected[p], start=1)
        ],
    )


@pytest.mark.parametrize(
    "settings", [{}, {"positives": 40, "negatives": 2, "lowest_percent": 30}]
)
def test_small_tiles_with_ties_and_skew_match_brute_force(spark, settings):
    rng = random.Random(0)
    vectors = [
        [0.01] * 4 if n % 3 == 0 else [rng.uniform(-0.02, 0.03) for _ in range(4)]
        for n in range(600)
    ]
    rows = [
        (n - 100, vector, rng.choice([0, 0, 1, 2, n]))
        for n, vector in enumerate(vectors)
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        col("vec_id") % 5 == 0,
        values_per_block=200,
        **settings
    )
    assert_same_rows(triplets_df, reference_hard_negatives(rows, 5, **settings))


def test_matches_brute_force_on_sample_embeddings(spark, small_data):
    embeddings_df = read_corpus_table(spark, small_data, "embeddings")
    expected = reference_hard_negatives(collect_tuples(embeddings_df), 100)
    assert len(expected) > 100
    assert_same_rows(
        mine_hard_negatives(embeddings_df, col("vec_id") % 100 == 0), expected
    )


def test_supports_large_components_when_score_fits_in_bigint(spark):
    rng = random.Random(0)
    values = [0, 1, 2, 3, -1, 2**21, 2**31, -(2**31), 2**41, -(2**41)]
    rows = [
        (n, [float(x) for x in rng.choices(values, k=3)], n % 3) for n in range(120)
    ]
    # The large terms cancel in the dot product of vector 200 with 201 or 202; doubles would round away the remainder.
    large = 2.0**45
    rows += [
        (200, [large, 1.0, large], 7),
        (201, [large, 9.0, -large], 7),
        (202, [large, 8.0, -large], 8),
    ]
    expected = reference_hard_negatives(rows, 1, scale=1)
    assert (200, 201, 1, 202, 9, 8) in expected and any(
        triplet[4] > 2**62 for triplet in expected
    )
    assert_same_rows(
        mine_hard_negatives(make_embeddings_df(spark, rows), lit(True), scale=1),
        expected,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (0, [1, 1], 0),
        (1, [1, 1], 0),
        (2, [2], 1),
        (3, [1, 0.9, 7], 1),
        (4, [], 1),
        (-(2**63), [0, 0], 2),
    ]
    valid_rows += [
        (10, [4e6, 0.004], 3),
        (11, [4e6, 0.008], 3),
        (12, [4e6, 0.004], 4),
        (13, [4e6, 0.012], 4),
    ]
    invalid_rows = [
        (20, None, 0),
        (21, [1, None], 1),
        (22, [1, math.nan], 1),
        (23, [math.inf, 1], 1),
        (24, [1, 1], None),
    ]
    invalid_rows += [
        (None, [1, 1], 1),
        (25, [1e30, 1], 0),
        valid_rows[0],
        valid_rows[2],
        (1, [1, 1], 9),
    ]
    conflicting_columns = dict.fromkeys(
        ("id", "vector", "score", "slot", "scaled", "is_anchor", "row_block"),
        lit("theirs"),
    )
    embeddings_df = make_embeddings_df(spark, valid_rows + invalid_rows).withColumns(
        conflicting_columns
    )
    assert_same_rows(
        mine_hard_negatives(embeddings_df, lit(True)),
        reference_hard_negatives(valid_rows, 1),
    )
    assert mine_hard_negatives(embeddings_df, lit(None).cast("boolean")).isEmpty()
    assert mine_hard_negatives(embeddings_df.filter("false"), lit(True)).isEmpty()

"""Unsupervised topic clustering, for mixing a corpus that has no topic labels.

Each text is vectorized by feature hashing its distinct words of at least `SHORTEST_TERM` bytes. Vectors
are mean-centered per language; otherwise the clusters would just reproduce the languages. K-means is
initialized from the best of several runs on a sample of up to `SEEDING_DOCUMENTS` documents, and each
iteration then aggregates over the full corpus. The sums are integers, so the topics do not depend on
how the corpus is partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, named_struct, pmod, xxhash64

from retail_marts.llm.batches import Batches, map_batches, map_column
from retail_marts.llm.words import LETTERS, Words

N_TOPICS = 8
DIMENSIONS = 256
SHORTEST_TERM = 4
# Hash languages into buckets to bound the model size regardless of the number of languages.
LANGUAGE_BUCKETS = 128

SEEDING_DOCUMENTS = 4096
SEEDING_RUNS = 10
SEEDING_PASSES = 15
MAX_PASSES = 4
# Convergence tolerance: stop early once the overall centroid shift is within this fraction of the centroids' norm.
SETTLED = 0.1


@dataclass(frozen=True)
class TopicModel:
    """The mean vector of each language bucket, and the topic centroids in the mean-centered space."""

    language_means: np.ndarray
    centres: np.ndarray

    def topic(self, terms: Column | str, language: Column | str) -> Column:
        """Return the label (e.g. `topic_3`) of the topic nearest to a `term_vector`. Ties go to the lowest index."""
        labels = pa.array(
            [f"topic_{topic_id}" for topic_id in range(len(self.centres))]
        )
        return map_column(
            _point_struct(terms, language),
            lambda points: labels.take(self.nearest(*_unpack_points(points))),
            "string",
        )

    def nearest(self, vectors: np.ndarray, languages: np.ndarray) -> np.ndarray:
        return (
            _centroid_scores(vectors - self.language_means[languages], self.centres)
            .round(6)
            .argmax(axis=1)
        )


def term_vector(text: Column | str) -> Column:
    """Hash a text into a fixed-norm vector of `DIMENSIONS` signed bytes, all zero if it is null or has no terms."""

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, LETTERS)
        terms = np.sort(
            (words.text.astype(np.uint64) << 32 | words.hashes >> 32)[
                words.lengths >= SHORTEST_TERM
            ]
        )
        terms = terms[np.diff(terms, prepend=~terms[:1]) > 0].astype(np.int64)
        flat_indices = (terms >> 32) * DIMENSIONS + (terms >> 1) % DIMENSIONS
        signs = (terms & 1) * 2 - 1
        sums = np.bincount(flat_indices, signs, len(texts) * DIMENSIONS).reshape(
            -1, DIMENSIONS
        )
        quantized = np.rint(
            127 * sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        )
        return pa.array(
            [row.tobytes() for row in quantized.astype(np.int8)], pa.binary()
        )

    return map_column(text, vectorize_batch, "binary")


def learn_topics(
    documents: DataFrame, n_topics: int = N_TOPICS, max_passes: int = MAX_PASSES
) -> TopicModel:
    """Fit k-means on a materialized table of `doc_id`, `lang` and `terms` (from `term_vector`). Topics may be empty."""
    points_df = documents.select(
        "doc_id", _point_struct("terms", "lang").alias("point")
    )
    # Prefilter by hash; otherwise every task would send a full sample's worth of rows.
    sample_hash = xxhash64("doc_id", "point")
    threshold = 2**65 * SEEDING_DOCUMENTS // max(points_df.count(), 1) - 2**63
    sample = (
        points_df.filter(sample_hash <= min(threshold, 2**63 - 1))
        .orderBy(sample_hash)
        .limit(SEEDING_DOCUMENTS)
        .toArrow()
    )
    model = _init_model(*_unpack_points(sample["point"].combine_chunks()), n_topics)
    for _ in range(max_passes):
        partial_sums_df = map_batches(
            points_df.select("point"),
            partial(_sum_batches, model),
            "place bigint, total bigint",
        )
        sparse_totals = (
            partial_sums_df.groupBy("place")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        totals = np.zeros((LANGUAGE_BUCKETS, n_topics, DIMENSIONS + 1), np.int64)
        totals.flat[sparse_totals["place"].to_numpy()] = sparse_totals[
            "total"
        ].to_numpy()
        previous_model = model
        model = _model_from_totals(totals)
        if np.linalg.norm(
            model.centres - previous_model.centres
        ) <= SETTLED * np.linalg.norm(model.centres):
            break
    return model


def _point_struct(terms: Column | str, language: Column | str) -> Column:
    bucket = pmod(xxhash64(language), lit(LANGUAGE_BUCKETS))
    return named_struct(lit("terms"), terms, lit("language"), bucket)


def _unpack_points(points: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(
        b"".join(points.field("terms").to_pylist()), np.int8
    ).reshape(-1, DIMENSIONS)
    return vectors, points.field("language").to_numpy()


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's squared norm minus its squared distance to each centroid. Higher is closer."""
    return 2 * points @ centroids.T - (centroids**2).sum(axis=1)


def _compute_cluster_totals(
    vectors: np.ndarray, languages: np.ndarray, topics: np.ndarray, n_topics: int
) -> np.ndarray:
    """Sum the vectors per language and topic, appending the vector count as the last element."""
    totals = np.zeros((LANGUAGE_BUCKETS * n_topics, DIMENSIONS + 1), np.int64)
    group_ids = languages * n_topics + topics
    for group_id, count in zip(*np.unique(group_ids, return_counts=True), strict=True):
        totals[group_id] = np.append(vectors[group_ids == group_id].sum(axis=0), count)
    return totals.reshape(LANGUAGE_BUCKETS, n_topics, -1)


def _sum_batches(model: TopicModel, batches: Batches) -> Batches:
    totals = np.zeros((LANGUAGE_BUCKETS, len(model.centres), DIMENSIONS + 1), np.int64)
    for batch in batches:
        vectors, languages = _unpack_points(batch["point"])
        totals += _compute_cluster_totals(
            vectors, languages, model.nearest(vectors, languages), len(model.centres)
        )
    flat_indices = np.flatnonzero(totals)
    yield pa.record_batch({"place": flat_indices, "total": totals.flat[flat_indices]})


def _model_from_totals(totals: np.ndarray) -> TopicModel:
    sums, counts = totals[..., :-1], totals[..., -1]
    means = sums.sum(axis=1) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TopicModel(
        means,
        (sums.sum(axis=0) - counts.T @ means)
        / np.maximum(counts.sum(axis=0), 1)[:, None],
    )


def _init_model(
    vectors: np.ndarray, languages: np.ndarray, n_topics: int
) -> TopicModel:
    """Initialize from the lowest-inertia k-means run on the sample, using PCA to reduce per-document noise."""
    model = _model_from_totals(
        _compute_cluster_totals(vectors, languages, np.zeros_like(languages), n_topics)
    )
    if not len(vectors):
        return model
    centered = vectors - model.language_means[languages]
    points = centered @ np.linalg.eigh(centered.T @ centered)[1][:, -n_topics:]
    rng = np.random.default_rng(0)
    best_scores = max(
        (_run_kmeans(points, n_topics, rng) for _ in range(SEEDING_RUNS)),
        key=lambda scores: scores.max(axis=1).sum(),
    )
    return _model_from_totals(
        _compute_cluster_totals(
            vectors, languages, best_scores.argmax(axis=1), n_topics
        )
    )


def _run_kmeans(
    points: np.ndarray, n_topics: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with k-means++ initialization and return the `_centroid_scores` for the final centroids."""
    centroids = points[rng.integers(len(points), size=1)]
    squared_norms = (points**2).sum(axis=1)
    while len(centroids) < n_topics:
        squared_distances = np.maximum(
            squared_norms - _centroid_scores(points, centroids).max(axis=1), 1e-9
        )
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(
                        len(points), p=squared_distances / squared_distances.sum()
                    )
                ],
            ]
        )
    for _ in range(SEEDING_PASSES):
        membership = np.eye(n_topics)[
            :, _centroid_scores(points, centroids).argmax(axis=1)
        ]
        centroids = (
            membership @ points / np.maximum(membership.sum(axis=1, keepdims=True), 1)
        )
    return _centroid_scores(points, centroids)

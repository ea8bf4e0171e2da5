"""Score document quality using attention pooling over passages.

Labels are at the document level, but a single passage can make a document low quality. Every passage is therefore
encoded, the network learns from the labels which passages to attend to, and their weighted sum is scored.

Scoring reads only the text, without truncation, in a single pass with no shuffle. Identical texts get the same
score, duplicate rows are all scored, and nulls in other columns have no effect. A null or empty text is scored
as one empty passage. An empty table returns no rows. Other columns pass through unchanged,
except those that share a name with an output column, which are overwritten.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from retail_marts.functions.frames import create_local_df
from retail_marts.llm.attention import GatedAttention, fit_gated_attention
from retail_marts.llm.batches import list_array, unpack_list_array, map_column
from retail_marts.llm.passages import (
    N_FEATURES,
    N_STATISTICS,
    WORDS_PER_PASSAGE,
    extract_passage_features,
    passage_count,
)
from retail_marts.sources.paths import ScratchFolder, SharedPath

MAX_EXAMPLES = 8_000
MAX_PASSAGES = 120_000
# Added to each feature's standard deviation when scaling. Word features carry less signal and overfit more easily.
STATISTICS_DAMPING, WORDS_DAMPING = 0.05, 1.0

PASSAGES = "array<struct<start: bigint, attention: double>>"


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network (a few thousand weights regardless of corpus size) and the passage size it was trained on."""

    network: GatedAttention
    words_per_passage: int = WORDS_PER_PASSAGE

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by `save`, so later crawls can be scored without retraining."""
        payload = json.loads(SharedPath(spark, path).read_text())
        network = GatedAttention(
            **{name: np.array(weights) for name, weights in payload["network"].items()}
        )
        if len(network.encoder) != N_FEATURES:
            raise ValueError(
                f"the classifier in {path} takes {len(network.encoder)} features, not {N_FEATURES}"
            )
        return cls(network, payload["words_per_passage"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as JSON to any file system Spark can access. Fails if the file already exists."""
        network = {
            name: weights.tolist() for name, weights in self.network._asdict().items()
        }
        payload = {"words_per_passage": self.words_per_passage, "network": network}
        SharedPath(spark, path).write_text(json.dumps(payload))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score` (probability that `text` is high quality) and `passages` (start offsets and attention)."""
        prediction = map_column(
            "text", self._score_batch, f"struct<score: double, passages: {PASSAGES}>"
        )
        return documents.withColumns(
            {"score": prediction["score"], "passages": prediction["passages"]}
        )

    def _score_batch(self, texts: pa.Array) -> pa.Array:
        offsets, features, starts = extract_passage_features(
            texts, self.words_per_passage
        )
        scores, attention = self.network.score(features, offsets)
        passages = pa.StructArray.from_arrays(
            [starts, attention], ["start", "attention"]
        )
        # Round away floating-point noise, which depends on a text's position in its batch.
        return pa.StructArray.from_arrays(
            [scores.round(10), list_array(offsets, passages)], ["score", "passages"]
        )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_passages: int = MAX_PASSAGES,
    words_per_passage: int = WORDS_PER_PASSAGE,
    seed: int = 0,
) -> QualityClassifier:
    """Train a binary classifier on documents whose `quality` label is 0 or 1.

    The network is fitted on whole labelled documents sampled by id hash: at most `max_examples` documents and
    `max_passages` passages in total. A document is skipped if it exceeds the remaining passage budget or half of
    the total budget. Null ids and other label values are skipped, a document with several labels takes
    the lowest, and rows are deduplicated by id, keeping the text that sorts first.
    With no training examples, every score is 0.5.
    """

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        offsets, features, _ = extract_passage_features(texts, words_per_passage)
        return list_array(offsets * N_FEATURES, features.ravel())

    with ScratchFolder(documents.sparkSession, "examples") as scratch:
        sample = _draw(documents, labels, max_examples)
        sample = scratch.hold(
            sample.withColumn(
                "n_passages", passage_count(col("text"), words_per_passage)
            )
        )
        features_col = map_column("text", extract_flat_features, "array<float>").alias(
            "features"
        )
        examples = (
            _limit_to_passage_budget(max_passages, sample)
            .select("draw", "quality", features_col)
            .toArrow()
            .sort_by("draw")
        )

    offsets, values = unpack_list_array(examples["features"].combine_chunks())
    features = values.reshape(-1, N_FEATURES)
    std = features.std(axis=0) if len(features) else 0
    scales = std + np.where(
        np.arange(N_FEATURES) < N_STATISTICS, STATISTICS_DAMPING, WORDS_DAMPING
    )
    network = fit_gated_attention(
        features, offsets // N_FEATURES, examples["quality"].to_numpy(), scales, seed
    )
    return QualityClassifier(network, words_per_passage)


def _draw(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows of `draw`, `quality` and `text` by id, so only the sampled texts are shuffled."""
    texts = documents.select("doc_id", "text")
    id_hash = xxhash64("doc_id")
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = (
        doc_labels.join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash)
        .limit(size)
    )
    grouped = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        id_hash.alias("draw"), "quality"
    )
    return grouped.agg(F.min("text").alias("text"))


def _limit_to_passage_budget(max_passages: int, sample: DataFrame) -> DataFrame:
    """Select the examples that fit the budget by passage count alone, to avoid computing features for the rest."""
    remaining, selected_keys = max_passages, []
    for id_hash, n_passages in sorted(sample.select("draw", "n_passages").collect()):
        if n_passages <= min(remaining, max_passages / 2):
            remaining -= n_passages
            selected_keys.append((id_hash,))
    return sample.join(
        broadcast(create_local_df(sample.sparkSession, selected_keys, "draw bigint")),
        "draw",
    )

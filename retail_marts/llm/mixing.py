"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are summed per cell, a combination of one value from each dimension. Iterative proportional fitting,
or raking (Deming and Stephan, 1940), scales the cells to each dimension's targets in turn until convergence.
A document's sampling probability is its cell's fitted token count divided by the cell's actual token count.

Every value needs a target, either its own or that of `OTHER`, which groups null and all unlisted values.
Values are grouped only if the targets include `OTHER`. Cells are raked in memory and broadcast, so sampling
needs no shuffle; exceeding `MAX_CELLS` raises an error. A null token count is treated as 0, and texts are
counted without truncation. The random draw depends only on `doc_id` and the seed, so task retries are
deterministic, and rows with equal or null ids get the same draw. Empty input gives empty output, and other
input columns never collide with internal column names.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from retail_marts.functions.columns import sums
from retail_marts.functions.frames import create_local_df
from retail_marts.llm.encoding import broadcast_tokenizer, token_count
from retail_marts.llm.topics import N_TOPICS, learn_topics, term_vector
from retail_marts.sources.paths import ScratchFolder, materialize

log = logging.getLogger(__name__)

OTHER = None
MAX_CELLS = 500_000
MAX_SWEEPS = 1000
TOLERANCE = 1e-9
# Lower bound on a cell's share. Conflicting targets drive some cells towards 0, which scaling cannot undo.
LEAST_SHARE = 1e-100
# Maximum factor by which tempering upweights a rare value's tokens relative to those of the most common value.
MAX_BOOST = 10
# The scarcest cells, up to this share of the mixture, are sampled in full instead of limiting the sample size.
SCARCE_SHARE = 1e-3

# Temperature sampling exponents that flatten each dimension's distribution.
TEMPERING = {"source": 0.5, "lang": 0.7, "topic": 0.9}

Targets = Mapping[str, Mapping[str | None, float]]


@dataclass(frozen=True)
class Mixture:
    """Sampling probabilities per cell. `gap` is the maximum deviation of an expected share from its target."""

    targets: Targets
    probabilities: Mapping[tuple[str | None, ...], float]
    gap: float

    def draw(
        self, documents: DataFrame, seed: int = 0, **dimensions: Column
    ) -> DataFrame:
        """Add `probability` and `sampled` columns to every row, replacing existing columns with those names.

        Each dimension is read from the column of the same name, unless an expression is passed for it.
        """
        flagged = self._draw(documents, seed, dimensions)
        other_cols = [
            name
            for name in documents.columns
            if name.lower() not in ("probability", "sampled")
        ]
        return flagged.select(
            *(col("row")[name].alias(name) for name in other_cols),
            "probability",
            "sampled",
        )

    def sample(
        self, documents: DataFrame, seed: int = 0, **dimensions: Column
    ) -> DataFrame:
        """Return the rows that `draw` flags as sampled, with their original columns."""
        return self._draw(documents, seed, dimensions).filter("sampled").select("row.*")

    def _draw(
        self, documents: DataFrame, seed: int, dimensions: Mapping[str, Column]
    ) -> DataFrame:
        uniform = (
            shiftrightunsigned(xxhash64(lit(f"mixing {seed}"), "doc_id"), 11) / 2.0**53
        )
        rows = _with_cell(
            documents,
            self.targets,
            dimensions,
            struct("*").alias("row"),
            uniform.alias("uniform"),
        )
        cells = create_local_df(
            rows.sparkSession,
            self.probabilities.items(),
            "cell array<string>, probability double",
        )
        joined = rows.join(broadcast(cells), "cell", "left").fillna(
            {"probability": 0.0}
        )
        return joined.withColumn("sampled", expr("uniform < probability"))


def mix_documents(
    documents: DataFrame,
    targets: Targets | None = None,
    token_budget: float = math.inf,
    tokenizer_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to match `targets` (default: `tempered_targets`), preserving all columns.

    Token counts and term vectors are computed once and materialized with each document. This avoids
    shuffling the text or joining sampled ids back to the corpus.
    """
    features = materialize(
        _extract_document_features(
            documents, tokenizer_path, struct("*").alias("document")
        ),
        "measured-documents",
    )
    topic = learn_topics(features).topic("terms", "lang")
    cells = (
        features.withColumn("topic", topic)
        .groupBy("source", "lang", "topic")
        .agg(*sums("n_tokens"))
    )
    with ScratchFolder(documents.sparkSession, "token-cells") as scratch:
        cells = scratch.hold(cells)
        mixture = fit_mixture(cells, targets or tempered_targets(cells), token_budget)
    return mixture.sample(features, seed, topic=topic).select("document.*")


def profile_documents(
    documents: DataFrame, tokenizer_path: str | None = None, n_topics: int = N_TOPICS
) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `lang`, learned `topic` and `n_tokens` for fitting a mixture.

    The texts are scanned once. Topics are learned from the compact term vectors computed in that scan.
    """
    with ScratchFolder(documents.sparkSession, "term-vectors") as scratch:
        features = scratch.hold(_extract_document_features(documents, tokenizer_path))
        topic = learn_topics(features, n_topics).topic("terms", "lang").alias("topic")
        return materialize(
            features.select("doc_id", "source", "lang", topic, "n_tokens"),
            "token-profile",
        )


def tempered_targets(
    profile: DataFrame,
    tempering: Mapping[str, float] = TEMPERING,
    max_boost: float = MAX_BOOST,
) -> Targets:
    """Compute a target weight for every value, proportional to a power of its `n_tokens`; see `TEMPERING`.

    An exponent of 1 preserves the distribution and 0 makes it uniform. Without `max_boost`, a rare value with
    a few tokens would be upweighted thousands of times, and the sample could only meet that target by dropping
    nearly everything else.
    """
    cell = array(*(col(dimension).cast("string") for dimension in tempering)).alias(
        "cell"
    )
    cells = _tokens_per_cell(profile.select(cell, "n_tokens"))
    targets = {}
    for position, (dimension, exponent) in enumerate(tempering.items()):
        totals = Counter()
        for values, tokens in cells.items():
            totals[values[position]] += tokens
        max_token_weight = max_boost * max(totals.values(), default=1) ** (exponent - 1)
        targets[dimension] = {
            value: min(count**exponent, max_token_weight * count)
            for value, count in totals.items()
        }
    return targets


def fit_mixture(
    profile: DataFrame,
    targets: Targets,
    token_budget: float = math.inf,
    scarce_share: float = SCARCE_SHARE,
) -> Mixture:
    """Fit sampling probabilities by raking token counts to `targets`, which are relative weights.

    `profile` must have `n_tokens` and a column for each dimension. The expected sample size is `token_budget`
    tokens, or the largest size possible before cells making up more than `scarce_share` of the mixture are
    exhausted. Exhausted cells are sampled in full, and the rest are raked again to compensate.

    A value with weight 0 is excluded, a value with tokens but no target raises `ValueError`, and a target for
    a value without tokens is ignored. If empty or exhausted cells make the targets infeasible, the first
    dimension takes priority and the `gap` is logged as a warning.
    """
    if not targets:
        raise ValueError("the targets need at least one dimension")
    if not all(
        0 <= weight < math.inf
        for weights in targets.values()
        for weight in weights.values()
    ):
        raise ValueError("target weights must be finite and not negative")
    if token_budget < 0 or not 0 <= scarce_share < 1:
        raise ValueError(
            "token_budget must not be negative, and scarce_share must be from 0 to below 1"
        )

    totals = _tokens_per_cell(_with_cell(profile, targets, {}, col("n_tokens")))
    for (dimension, weights), values in zip(
        targets.items(), zip(*totals, strict=True), strict=False
    ):
        if OTHER in values and OTHER not in weights:
            raise ValueError(
                f"some values of '{dimension}' have no target; name them or give OTHER a weight"
            )
    active_cells = {
        cell: tokens
        for cell, tokens in totals.items()
        if all(
            weights[value]
            for weights, value in zip(targets.values(), cell, strict=True)
        )
    }
    if not active_cells or not token_budget:
        return Mixture(targets, {}, 0.0)

    margins = []
    for weights, values in zip(
        targets.values(), zip(*active_cells, strict=True), strict=True
    ):
        value_to_index = {
            value: index for index, value in enumerate(dict.fromkeys(values))
        }
        shares = np.array([weights[value] for value in value_to_index], float)
        margins.append(
            (
                np.array([value_to_index[value] for value in values]),
                shares / shares.sum(),
            )
        )
    tokens = np.array(list(active_cells.values()), float)
    uncapped_shares, _ = _rake(tokens / tokens.sum(), margins)
    sample_tokens = min(
        token_budget, _max_sample_tokens(tokens, uncapped_shares, scarce_share)
    )
    fitted_shares, gap = _rake(
        uncapped_shares, margins, ceilings=tokens / sample_tokens
    )
    if gap > TOLERANCE:
        log.warning("the targets cannot all be met; a share is off by %.3g", gap)
    probabilities = fitted_shares / (tokens / sample_tokens)
    return Mixture(
        targets, dict(zip(active_cells, probabilities.tolist(), strict=True)), gap
    )


def _max_sample_tokens(
    tokens: np.ndarray, shares: np.ndarray, scarce_share: float
) -> float:
    """Return the share-weighted `scarce_share` quantile of the sample sizes at which each cell is exhausted."""
    return float(
        np.quantile(
            tokens / shares, scarce_share, weights=shares, method="inverted_cdf"
        )
    )


def _rake(
    cells: np.ndarray,
    margins: list[tuple[np.ndarray, np.ndarray]],
    ceilings: np.ndarray | float = math.inf,
) -> tuple[np.ndarray, float]:
    """Run iterative proportional fitting and return the fitted shares and the maximum deviation from a target.

    Each margin describes one dimension: the value index of every cell, and the target share of each value.
    """
    for _ in range(MAX_SWEEPS):
        for indices, shares in reversed(margins):
            cells = np.clip(
                cells * (shares / np.bincount(indices, cells))[indices],
                LEAST_SHARE,
                ceilings,
            )
        gap = max(
            np.abs(np.bincount(indices, cells) - shares).max()
            for indices, shares in margins
        )
        if gap <= TOLERANCE:
            break
    return cells, float(gap)


def _extract_document_features(
    documents: DataFrame, tokenizer_path: str | None, *kept: Column
) -> DataFrame:
    n_tokens = token_count(
        "text", broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    ).alias("n_tokens")
    return documents.select(
        "doc_id", "source", "lang", n_tokens, term_vector("text").alias("terms"), *kept
    )


def _with_cell(
    rows: DataFrame, targets: Targets, dimensions: Mapping[str, Column], *kept: Column
) -> DataFrame:
    """Select the `kept` columns and each row's `cell` key, mapping values not listed in `targets` to null."""
    values = array(
        *(
            dimensions.get(dimension, col(dimension)).cast("string")
            for dimension in targets
        )
    )
    rows = rows.select(*kept, values.alias("cell"))
    lookup_cols = [f"named_{i}" for i in range(len(targets))]
    for position, weights in enumerate(targets.values()):
        if len(weights) > MAX_CELLS:
            raise ValueError(f"a dimension may have at most {MAX_CELLS} targets")
        lookup = create_local_df(
            rows.sparkSession, zip(weights), f"{lookup_cols[position]} string"
        )
        rows = rows.join(
            broadcast(lookup),
            col("cell")[position] == col(lookup_cols[position]),
            "left",
        )
    return rows.withColumn("cell", array(*lookup_cols)).drop(*lookup_cols)


def _tokens_per_cell(rows: DataFrame) -> dict[tuple[str | None, ...], int]:
    totals = (
        rows.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0")
    )
    cells = totals.orderBy("cell").limit(MAX_CELLS + 1).collect()
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"the corpus has over {MAX_CELLS} cells; give targets that pool its rare values as OTHER"
        )
    return {tuple(cell): tokens for cell, tokens in cells}

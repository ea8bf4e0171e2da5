"""Absorbing Markov chains estimated from observed paths that end in success or failure.

The expected total reward from each state is the solution of `value = reward + P value`. It is computed
with a restarted minimal residual method on DataFrames. Each cycle propagates the residual through the
transitions for a few sweeps (one join and aggregation each), then takes the linear combination of sweeps
that minimizes the residual. Only their inner products, a few dozen numbers, are collected to the driver.

Plain fixed-point iteration would need millions of sweeps for two pages that link to each other; extrapolation
solves such a loop in one cycle. Long chains and rings converge slowly either way. After a slow cycle,
transitions are therefore rerouted around states with an out-degree of one or two, doubling the distance a sweep
covers there. If that does not help, the out-degree limit is raised for states whose residual remains large.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from itertools import combinations_with_replacement, count, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from retail_marts.functions.columns import not_null, sum_or_zero, sums
from retail_marts.functions.frames import union_by_name
from retail_marts.sources.paths import ScratchFolder, SharedPath, materialize

SWEEPS_PER_CYCLE = 8
# Sentinel goal id for success. Not null, since a null key would keep every sweep from using Spark's fast hash map.
SUCCESS = "-1L"

# Thresholds on a cycle's residual ratio (after / before). Above them, respectively: states are eliminated, the cycle
# counts as stalled, and its extrapolation is discarded in favor of the plain sweeps.
SLOW, STUBBORN, STUCK = 0.1, 0.5, 0.999
# Every PATIENCE stalled cycles, the out-degree limit doubles for states with residual >= LINGERING * max residual.
PATIENCE, LINGERING = 3, 0.01


class NotConvergedError(ArithmeticError):
    """Raised when the solver does not converge within `max_cycles`."""


class AbsorbingChain:
    """A Markov chain defined by transition counts: rows of `state`, `next_state`, `success` and `moves`.

    A null `next_state` ends a path, and `success` gives its outcome. Since the counts come from completed
    paths, every state can reach absorption. The error is the residual accumulated along a path. It is
    estimated from the ratio of value updates to residuals so far, and the solver runs until it is below
    `accuracy`, with no cycle limit unless `max_cycles` is set. States that cannot reach success get exactly 0.
    """

    def __init__(
        self, moves: DataFrame, accuracy: float = 1e-10, max_cycles: int | None = None
    ):
        self.moves = materialize(moves, "moves")
        self.accuracy = accuracy
        self.max_cycles = max_cycles
        transition_count = col("moves")
        states = self.moves.groupBy("state").agg(
            F.sum(transition_count).alias("visits"),
            sum_or_zero(when(col("success"), transition_count)).alias("successes"),
            F.sum(
                when(~col("state").eqNullSafe(col("next_state")), transition_count)
            ).alias("departures"),
        )
        # Materialize with a surrogate key: joins and aggregations are far cheaper on integers than on long strings.
        self._states = materialize(
            states.withColumn("id", monotonically_increasing_id()), "states"
        )

    def success_chances(self) -> DataFrame:
        """Return each `state` with its `visits` and `success_chance`, the probability of reaching success from it."""
        probabilities = self._solve(self._success_rewards()).selectExpr(
            "id", f"{_clamp_probability('value')} AS success_chance"
        )
        return self._states.join(probabilities, "id").select(
            "state", "visits", "success_chance"
        )

    def removal_effects(self) -> DataFrame:
        """Return each `state` with its `visits` and `removal_effect`, the fraction of successes lost if paths fail there.

        Lost successes are the number of paths that ever enter the state times its success probability. That
        number is the state's total entries divided by the expected entries per path that reaches it (`stays`),
        so the chain need not be re-solved for each removed state. Expected entries are solved for only at hubs:
        states that are the more visited end of some transition. Any other state, such as a rare referrer, is
        entered only from hubs, so its value is derived from theirs. The row count is therefore states times hubs.
        """
        transitions = self._onward()
        hubs = transitions.selectExpr(
            "if(array(visits, id) > array(next_visits, next_id), id, next_id) AS goal"
        )
        entry_rewards = hubs.distinct().selectExpr("goal", "goal AS id", "1D AS reward")
        incoming = transitions.selectExpr("id AS goal", "next_id AS id", "chance")
        solved = self._solve(
            union_by_name(self._success_rewards(), entry_rewards)
        ).join(incoming, ["goal", "id"], "left")
        per_state = solved.groupBy("id").agg(
            expr(
                f"max({_clamp_probability('value')}) FILTER (WHERE goal = {SUCCESS}) AS success_chance"
            ),
            expr(
                "coalesce(max(value) FILTER (WHERE goal = id), 1 + sum(value * chance), 1) AS stays"
            ),
        )
        total_successes = self._states.agg(nullif(F.sum("successes"), lit(0))).scalar()
        effect = expr("departures / stays * success_chance") / total_successes
        return self._states.join(per_state, "id").select(
            "state", "visits", effect.alias("removal_effect")
        )

    def _onward(self) -> DataFrame:
        """Return transitions from `id` to a different `next_id`, with their probability (`chance`) and both visit counts."""
        outgoing = self.moves.filter("state <> next_state").join(self._states, "state")
        targets = self._states.selectExpr(
            "state AS next_state", "id AS next_id", "visits AS next_visits"
        )
        return outgoing.join(targets, "next_state").withColumn(
            "chance", expr("moves / departures")
        )

    def _success_rewards(self) -> DataFrame:
        return self._states.selectExpr(
            f"{SUCCESS} AS goal", "id", "successes / departures AS reward"
        )

    def _solve(self, rewards: DataFrame) -> DataFrame:
        """Return the expected total reward (`value`) per `goal` and start `id`, earning `reward` on each state entry.

        Self-loops are collapsed into a single entry, so a frequently reloaded page does not slow convergence.
        """
        estimate = rewards.selectExpr("goal", "id", "0D AS value", "reward AS r0")
        tolerance, stalled_cycles = self.accuracy, 0
        with ScratchFolder(
            rewards.sparkSession, "chain"
        ) as scratch, ExitStack() as cycle_cleanup:
            steps = self._store_steps(
                self._onward().select("id", "next_id", "chance"), scratch / "steps"
            )
            for cycle in islice(count(), self.max_cycles):
                folder = ScratchFolder(rewards.sparkSession, "sweeps")
                estimate, residual_ratio, update_ratio, rms_residual = (
                    _extrapolate_estimate(_sweep(estimate, steps), folder)
                )
                cycle_cleanup.close()
                cycle_cleanup.enter_context(folder)

                tolerance = min(tolerance, self.accuracy / max(update_ratio, 1))
                if (
                    rms_residual <= tolerance
                    and estimate.filter(F.abs("r0") > tolerance).isEmpty()
                ):
                    return materialize(estimate.drop("r0"), "chain-values")
                stalled_cycles += residual_ratio > STUBBORN
                if residual_ratio > SLOW:
                    transitions, estimate = _eliminate_low_degree_states(
                        steps, estimate, most_ways=2 << stalled_cycles // PATIENCE
                    )
                    steps = self._store_steps(transitions, scratch / f"steps-{cycle}")
                    estimate = (scratch / f"bypassed-{cycle}").hold(estimate)
        raise NotConvergedError(
            f"the chain is not solved after {self.max_cycles} cycles"
        )

    def _store_steps(self, transitions: DataFrame, folder: SharedPath) -> DataFrame:
        """Materialize transitions, adding a null-`chance` self-edge per state to carry its columns through a sweep."""
        return folder.hold(
            union_by_name(
                transitions,
                self._states.selectExpr("id", "id AS next_id", "departures AS weight"),
            )
        )


class _Cycle(NamedTuple):
    """A cycle's result. `gain` and `movement` are the residual and update norms relative to the previous residual norm."""

    estimate: DataFrame
    gain: float
    movement: float
    mean_residual: float


def _clamp_probability(value: str) -> str:
    return f"least(greatest({value}, 0D), 1D) + 0D"


def _sweep(estimate: DataFrame, steps: DataFrame) -> DataFrame:
    """Add columns `r1`, `r2`, ... with the residuals after successive fixed-point sweeps starting from `r0`."""
    carried_columns = ["value", "r0"]
    for sweep in range(SWEEPS_PER_CYCLE):
        successors = estimate.selectExpr(
            "goal", "id AS next_id", *carried_columns
        ).join(steps, "next_id")
        agg_exprs = [
            f"sum(if(id = next_id, {name}, 0)) AS {name}"
            for name in ("weight", *carried_columns)
        ]
        agg_exprs.append(f"coalesce(sum(chance * r{sweep}), 0) AS r{sweep + 1}")
        estimate = successors.groupBy("goal", "id").agg(*map(expr, agg_exprs))
        carried_columns.append(f"r{sweep + 1}")
    return estimate


def _extrapolate_estimate(residuals: DataFrame, folder: SharedPath) -> _Cycle:
    """Materialize the sweeps, observing their inner products in the same pass, and combine them by least squares.

    Adding `r[k]` to the value reduces the residual by `r[k] - r[k + 1]`. A sweep is non-expansive in the
    norm weighted by departures, so every cycle makes progress in that norm.
    """
    sweeps = range(SWEEPS_PER_CYCLE)
    observation = Observation()
    deltas = [f"(r{k} - r{k + 1})" for k in sweeps]
    vectors = [*deltas, f"r{SWEEPS_PER_CYCLE}"]
    pairs = [("1", "1"), ("r0", "r0"), *combinations_with_replacement(vectors, 2)]
    inner_products = (
        expr(f"sum(weight * {a} * {b}) AS p{i}") for i, (a, b) in enumerate(pairs)
    )
    residuals = folder.hold(residuals.observe(observation, *inner_products))
    metrics = observation.get
    total_weight, initial_sq_norm, *products = (
        metrics[f"p{i}"] for i in range(len(pairs))
    )
    if not initial_sq_norm:
        return _Cycle(residuals.select("goal", "id", "value", "r0"), 0.0, 0.0, 0.0)

    gram = np.zeros((len(vectors), len(vectors)))
    gram[np.triu_indices(len(vectors))] = gram.T[np.triu_indices(len(vectors))] = (
        products
    )
    scales = 1 / np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))[:-1]
    coeffs = (
        scales
        * np.linalg.lstsq(
            gram[:-1, :-1] * np.outer(scales, scales), gram[:-1, -1] * scales, 1e-14
        )[0]
    )
    final_sq_norm = max(gram[-1, -1] - coeffs @ gram[:-1, -1], 0)
    if final_sq_norm > STUCK**2 * initial_sq_norm:
        coeffs[:] = 0

    estimate = residuals.withColumn("extra", lit(coeffs.tolist())).selectExpr(
        "goal",
        "id",
        "value" + "".join(f" + (1 + extra[{k}]) * r{k}" for k in sweeps) + " AS value",
        vectors[-1]
        + "".join(f" - extra[{k}] * {deltas[k]}" for k in sweeps)
        + " AS r0",
    )
    # Each r[k] is the sum of vectors[k:], so the value update can be expressed in terms of those vectors.
    update = np.cumsum(np.append(1 + coeffs, 0))
    return _Cycle(
        estimate,
        *map(
            math.sqrt,
            (
                final_sq_norm / initial_sq_norm,
                abs(update @ gram @ update) / initial_sq_norm,
                final_sq_norm / total_weight,
            ),
        ),
    )


def _eliminate_low_degree_states(
    steps: DataFrame, estimate: DataFrame, most_ways: int
) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent system with each low out-degree state's equation substituted into its predecessors'."""
    transitions = steps.filter(not_null("chance")).drop("weight")
    states = (
        union_by_name(transitions, estimate)
        .groupBy("id")
        .agg(F.count("chance"), F.max(F.abs("r0")))
        .toDF("id", "ways", "r0")
    )
    has_large_residual = (
        col("r0") >= LINGERING * estimate.agg(F.max(F.abs("r0"))).first()[0]
    )
    eliminated = states.filter(
        col("ways") <= when(has_large_residual, most_ways).otherwise(2)
    ).selectExpr("id AS next_id")

    incoming = transitions.join(eliminated, "next_id")
    outgoing = transitions.toDF("next_id", "beyond", "passing")
    shortcuts = incoming.join(outgoing, "next_id").selectExpr(
        "id", "beyond AS next_id", "chance * passing AS chance"
    )
    rerouted = (
        union_by_name(transitions.join(eliminated, "next_id", "anti"), shortcuts)
        .groupBy("id", "next_id")
        .agg(*sums("chance"))
    )
    successor_residuals = incoming.join(
        estimate.withColumnRenamed("id", "next_id"), "next_id"
    )
    estimate = union_by_name(
        estimate, successor_residuals.selectExpr("goal", "id", "chance * r0 AS r0")
    )

    self_loops = rerouted.filter("id = next_id").selectExpr(
        "id", "1 - chance AS leaving"
    )
    self_loop_factor = 1 / coalesce("leaving", lit(1.0))
    transitions = rerouted.filter("id <> next_id").join(self_loops, "id", "left")
    estimate = (
        estimate.groupBy("goal", "id")
        .agg(*sums("value", "r0"))
        .join(self_loops, "id", "left")
    )
    return (
        transitions.select(
            "id", "next_id", (col("chance") * self_loop_factor).alias("chance")
        ),
        estimate.select(
            "goal", "id", "value", (col("r0") * self_loop_factor).alias("r0")
        ),
    )

"""Tests for Markov chains, connected components and co-occurrence counts on graphs with known results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations, product

import numpy as np
import pytest

from retail_marts.functions.frames import create_local_df
from retail_marts.graphs.components import (
    component_labels,
    connected_components,
    contract_partition_edges,
)
from retail_marts.graphs.cooccurrence import count_cooccurrences
from retail_marts.graphs.markov import AbsorbingChain, NotConvergedError
from tests.support import assert_same_rows, collect_tuples

TRANSITIONS_SCHEMA = "state string, next_state string, success boolean, moves long"


def test_chain_handles_self_loop_and_dead_end(spark):
    # Twenty walks start in "a", which has a heavily weighted self-loop. One of those that reach "b" returns to "a".
    transitions = [
        ("a", "a", False, 10**6),
        ("a", "b", False, 7),
        ("a", "dead", False, 14),
        ("dead", None, False, 14),
    ]
    transitions += [("b", "a", False, 1), ("b", None, True, 5), ("b", None, False, 1)]
    chain = AbsorbingChain(create_local_df(spark, transitions, TRANSITIONS_SCHEMA))
    probabilities = collect_tuples(chain.success_chances())
    assert_same_rows(
        probabilities, [("a", 10**6 + 21, 0.25), ("b", 7, 0.75), ("dead", 14, 0.0)]
    )
    assert ("dead", 14, 0.0) in probabilities
    assert_same_rows(
        chain.removal_effects().drop("visits"), [("a", 1.0), ("b", 1.0), ("dead", 0.0)]
    )


def test_chain_has_no_path_length_limit(spark):
    path = [(f"step {a}", f"step {b}", False, 4) for a, b in pairwise(range(600))]
    path += [("step 599", None, True, 1), ("step 599", None, False, 3)]
    cycle = [
        ("x", "y", False, 10**6 + 2),
        ("y", "x", False, 10**6),
        ("y", None, True, 1),
        ("y", None, False, 1),
    ]
    probabilities_df = (
        AbsorbingChain(create_local_df(spark, path + cycle, TRANSITIONS_SCHEMA))
        .success_chances()
        .drop("visits")
    )
    assert_same_rows(
        probabilities_df,
        [("x", 0.5), ("y", 0.5), *((f"step {n}", 0.25) for n in range(600))],
    )


def test_bidirectional_ring_with_rare_absorption_matches_direct_solution(spark):
    transitions = [("0", None, True, 1), ("50", None, False, 1)]
    coefficients = 2000 * np.eye(100)
    coefficients[[0, 50], [0, 50]] += 1
    for state, step in product(range(100), (1, -1)):
        transitions.append((str(state), str((state + step) % 100), False, 1000))
        coefficients[state, (state + step) % 100] = -1000
    probabilities_df = (
        AbsorbingChain(
            create_local_df(spark, transitions, TRANSITIONS_SCHEMA), max_cycles=15
        )
        .success_chances()
        .drop("visits")
    )
    assert_same_rows(
        probabilities_df,
        list(
            zip(
                map(str, range(100)),
                np.linalg.solve(coefficients, np.eye(100)[0]).tolist(),
            )
        ),
    )


def test_removal_effects_match_matrix_inverse_for_many_states(spark):
    rng = random.Random(0)
    transition_counts = Counter()
    num_states = 2000
    for rare_state in range(num_states):
        walk = rng.choices(range(20), k=rng.randint(0, 3)) + [rare_state] * rng.randint(
            1, 2
        )
        walk += [rng.randrange(num_states)] * (rng.random() < 0.02)
        rng.shuffle(walk)
        transition_counts.update(
            [
                *((a, b, False) for a, b in pairwise(walk)),
                (walk[-1], None, rng.random() < 0.2),
            ]
        )

    count_matrix = np.zeros((num_states, num_states))
    visits = np.zeros(num_states)
    successes = np.zeros(num_states)
    for (state, next_state, success), count in transition_counts.items():
        visits[state], successes[state] = (
            visits[state] + count,
            successes[state] + success * count,
        )
        if next_state is not None:
            count_matrix[state, next_state] = count
    fundamental_matrix = np.linalg.inv(
        np.eye(num_states) - count_matrix / visits[:, None]
    )
    expected_effects = (
        visits
        / fundamental_matrix.diagonal()
        * (fundamental_matrix @ (successes / visits))
        / successes.sum()
    )

    transitions = [
        (str(a), None if b is None else str(b), success, count)
        for (a, b, success), count in transition_counts.items()
    ]
    actual_df = (
        AbsorbingChain(create_local_df(spark, transitions, TRANSITIONS_SCHEMA))
        .removal_effects()
        .drop("visits")
    )
    assert_same_rows(
        actual_df,
        list(zip(map(str, range(num_states)), expected_effects.tolist(), strict=True)),
    )


def test_chain_handles_clique_with_rare_absorption(spark):
    transitions = [(a, b, False, 10**6) for a, b in permutations("xyz", 2)]
    transitions += [
        (state, None, success, 1) for state in "xyz" for success in (True, False)
    ]
    probabilities_df = (
        AbsorbingChain(create_local_df(spark, transitions, TRANSITIONS_SCHEMA))
        .success_chances()
        .drop("visits")
    )
    assert_same_rows(probabilities_df, [(state, 0.5) for state in "xyz"])


def test_chain_raises_when_not_converged(spark):
    path = [
        *((str(a), str(b), False, 1) for a, b in pairwise(range(30))),
        ("29", None, True, 1),
    ]
    with pytest.raises(NotConvergedError):
        AbsorbingChain(
            create_local_df(spark, path, TRANSITIONS_SCHEMA), max_cycles=1
        ).success_chances()


def test_connected_components_of_long_chains_and_stars(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 1300)
    chain = nodes[:1000]
    star = nodes[1000:1200]
    pairs = list(zip(nodes[1200::2], nodes[1201::2], strict=True))
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), *pairs, *pairs]
    edges_df = create_local_df(spark, edges, "a long, b long")
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(
        component == min(group) for component, group in nodes_by_component.items()
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_partition_edge_contraction_preserves_components(spark, partitions):
    nodes = [2**63 - 1, *random.Random(0).sample(range(-500, 500), 228), -(2**63)]
    chain, clique = nodes[:200], nodes[200:]
    edges = [
        *pairwise(chain),
        *permutations(clique, 2),
        (chain[0], None),
        (None, clique[0]),
        (900, 900),
    ]
    contracted_df = contract_partition_edges(
        create_local_df(spark, edges, "a long, b long").coalesce(partitions)
    )
    if partitions == 1:
        assert set(collect_tuples(contracted_df)) == {
            (min(group), n)
            for group in (chain, clique)
            for n in group
            if n > min(group)
        }
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(component_labels(contracted_df)):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [set(clique), set(chain)]


@pytest.mark.parametrize("items_per_stretch", [4, 64])
def test_cooccurrence_counts_match_brute_force(spark, items_per_stretch):
    rng = random.Random(0)
    items = [f"item {n}" for n in range(30)]
    baskets = [items, *(rng.sample(items, rng.randint(1, 5)) for _ in range(400))]
    owner_items = [
        (owner, item) for owner, basket in enumerate(baskets) for item in basket
    ]
    actual_df = count_cooccurrences(
        create_local_df(spark, owner_items, "owner long, item string"),
        items_per_stretch,
    )
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        actual_df, [(*pair, owner_count) for pair, owner_count in expected.items()]
    )

"""Tests for Markov chain reach probabilities against fixed-point iteration and direct solves."""

import random
from collections import Counter

import numpy as np

from millrace.operators.chains import compute_reach_probabilities
from millrace.plans.insights import purchase_reach_probability
from millrace.plans.insights_sql import TYPE_SUCCESSORS
from tests.support import assert_rows_equal, create_df, query_rows

TRANSITION_SCHEMA = "state string, next_state string, weight long"


def iterate_absorption_probabilities(
    transitions: list[tuple], target: str
) -> list[tuple]:
    total_weights, probabilities = Counter(), Counter()
    for state, _, weight in transitions:
        total_weights[state] += weight
    for _ in range(5_000):
        previous, probabilities = probabilities, Counter()
        for state, next_state, weight in transitions:
            probabilities[state] += previous[next_state] * weight / total_weights[state]
        probabilities[target] = 1.0
    return [
        (state, weight, probabilities[state]) for state, weight in total_weights.items()
    ]


def test_purchase_probabilities_match_fixed_point_iteration(spark, export_dir):
    expected = iterate_absorption_probabilities(
        query_rows(export_dir, TYPE_SUCCESSORS), "purchase"
    )
    assert_rows_equal(purchase_reach_probability(spark, export_dir), expected)


def test_state_with_dominant_self_loop_is_solved_exactly(spark):
    transitions = [
        ("a", "a", 10**9),
        ("a", "goal", 1),
        ("a", None, 3),
        ("goal", None, 1),
    ]
    assert_rows_equal(
        compute_reach_probabilities(
            create_df(spark, transitions, TRANSITION_SCHEMA), "goal"
        ),
        [("a", 10**9 + 4, 0.25), ("goal", 1, 1.0)],
    )


def test_small_block_size_does_not_change_results(spark):
    rng = random.Random(0)
    rare_states = [f"rare{i}" for i in range(10)]
    transitions = [("a", "b", 900_000), ("b", "a", 500_000), ("b", None, 400_000)]
    transitions += [("b", "goal", 100_000), ("goal", None, 1), ("rare0", "rare1", 1)]
    for state in rare_states:
        transitions += [("a", state, 1), (state, rng.choice(["a", "goal", None]), 1)]
    result_df = compute_reach_probabilities(
        create_df(spark, transitions, TRANSITION_SCHEMA), "goal", block_states=4
    )
    assert_rows_equal(result_df, iterate_absorption_probabilities(transitions, "goal"))


def test_large_chain_with_slowly_converging_rare_states_matches_dense_solve(spark):
    rng = random.Random(0)
    states = [f"type{i}" for i in range(2_000)]
    transitions = [("loop", "loop", 99), ("loop", "goal", 1), ("goal", None, 1)]
    transitions += [("tick", "tock", 999), ("tick", None, 1), ("tock", "tick", 999)]
    transitions += [("tock", "loop", 1), ("type0", "tick", 5), ("type1", "goal", 900)]
    for state in states:
        transitions += [
            (rng.choice(states[:4]), state, 1),
            (state, rng.choice(states), 3),
        ]
        transitions += [(state, rng.choice([*states[:4], None]), 1)]

    state_index = {
        state: n
        for n, state in enumerate(["goal", "loop", "tick", "tock", *states, None])
    }
    weight_matrix = np.zeros((len(state_index) - 1, len(state_index)))
    for state, next_state, weight in transitions:
        weight_matrix[state_index[state], state_index[next_state]] += weight
    totals = weight_matrix.sum(axis=1)
    probabilities = np.linalg.solve(
        np.diag(totals) - weight_matrix[:, :-1], np.eye(len(totals))[0]
    )
    result_df = compute_reach_probabilities(
        create_df(spark, transitions, TRANSITION_SCHEMA), "goal"
    )
    assert_rows_equal(
        result_df, zip(state_index, totals.astype(int).tolist(), probabilities.tolist())
    )

"""Compute hitting probabilities for a Markov chain given as transition counts.

The linear system is solved exactly by block elimination. Each round partitions the remaining states
into blocks by ascending degree and selects those with no neighbour in an earlier block. One task
per block computes the exit probabilities of its selected states, and a join reroutes all other
transitions around them. The first block is always selected in full, so every round makes progress
however slowly the chain converges. Finally, back-substitution runs through the rounds in reverse.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.scratch import materialize, staging

# Approximate number of states solved together in one task.
STATES_PER_BLOCK = 500

_TRANSITION_SCHEMA = "state string, next_state string, weight double"


def compute_reach_probabilities(
    transitions_df: DataFrame, target: str, block_states: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return the total ``weight`` and ``probability`` of reaching ``target`` for each ``state``.

    ``transitions_df`` has the columns ``state``, ``next_state`` (null where a walk terminates) and
    ``weight``. Every state must have a path that terminates or reaches the target.
    """
    state, weight = F.col("state"), F.col("weight")
    with staging("chain") as stage:
        transitions_df = stage(transitions_df)
        edges_df = transitions_df.filter(state != target).withColumn(
            "weight", weight.cast("double")
        )
        solved_df = transitions_df.sparkSession.range(1).select(
            F.lit(target).alias("state"), F.lit(1.0).alias("probability")
        )
        for exits_df in reversed(_eliminate_states(edges_df, block_states, stage)):
            joined_df = exits_df.join(
                solved_df.toDF("next_state", "probability"), "next_state"
            )
            newly_solved_df = joined_df.groupBy(state).agg(
                F.sum(weight * F.col("probability"))
            )
            solved_df = stage(solved_df.union(newly_solved_df))
        totals_df = transitions_df.groupBy(state).agg(F.sum(weight).alias("weight"))
        probability = F.least(F.zeroifnull("probability"), F.lit(1.0))
        result_df = totals_df.join(solved_df, "state", "left").withColumn(
            "probability", probability
        )
        return materialize(result_df, "reach")


def _eliminate_states(
    edges_df: DataFrame, block_states: int, stage: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Return each round's exit probabilities from its eliminated states to the remaining ones."""
    rounds = []
    while not edges_df.isEmpty():
        blocks_df = _assign_blocks(
            stage(_compute_degree_buckets(edges_df)), block_states, seed=len(rounds)
        )
        exits_df = stage(
            _compute_exit_probabilities(
                edges_df.join(_select_states_to_eliminate(edges_df, blocks_df), "state")
            )
        )
        edges_df = stage(_reroute_transitions(edges_df, exits_df))
        rounds.append(exits_df)
    return rounds


def _compute_degree_buckets(edges_df: DataFrame) -> DataFrame:
    """Compute floor(log2(in-degree + out-degree)) for each state with outgoing transitions."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("state", "next_state")).alias("enters", "state")
    )
    degree_bucket = F.floor(F.log2(F.count("*"))).cast("int").alias("degree")
    degrees_df = endpoints_df.groupBy("state").agg(
        degree_bucket, F.min("enters").alias("only_enters")
    )
    return degrees_df.filter(F.col("only_enters") == 0).select("state", "degree")


def _assign_blocks(degrees_df: DataFrame, block_states: int, seed: int) -> DataFrame:
    """Assign states to blocks by ascending degree, hashing to approximate rank within a bucket."""
    counts = np.zeros(64, np.int64)
    for degree, count in degrees_df.groupBy("degree").count().collect():
        counts[degree] = count
    offset, bucket_size = (
        F.lit(n)[F.col("degree")] for n in (np.cumsum(counts) - counts, counts)
    )
    rank = offset + F.pmod(F.xxhash64("state", F.lit(seed)), bucket_size)
    return degrees_df.select("state", F.floor(rank / block_states).alias("block"))


def _select_states_to_eliminate(edges_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Select states with no neighbour in an earlier block, making the blocks independent."""
    block_edges_df = edges_df.join(blocks_df, "state").join(
        blocks_df.toDF("next_state", "next_block"), "next_state"
    )
    block_diff = F.col("next_block") - F.col("block")
    later_state = (
        F.when(block_diff < 0, F.col("state"))
        .when(block_diff > 0, F.col("next_state"))
        .alias("state")
    )
    return blocks_df.join(
        block_edges_df.select(later_state).distinct(), "state", "left_anti"
    )


def _compute_exit_probabilities(edges_df: DataFrame) -> DataFrame:
    """Compute the probability of first exiting a block to each external state or by terminating."""

    def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
        src_idx, states = pd.factorize(pdf["state"])
        dst_idx = states.get_indexer(pdf["next_state"])
        weight = pdf["weight"].to_numpy()
        # Exclude self-loops rather than subtracting them, to preserve precision for rare exits.
        weight = weight * (dst_idx != src_idx)
        is_exit = dst_idx < 0
        system_matrix = np.diag(np.bincount(src_idx, weight))
        np.subtract.at(
            system_matrix, (src_idx[~is_exit], dst_idx[~is_exit]), weight[~is_exit]
        )
        exit_idx, exit_states = pd.factorize(
            pdf["next_state"][is_exit], use_na_sentinel=False
        )
        exit_weights = np.zeros((len(states), len(exit_states)))
        np.add.at(exit_weights, (src_idx[is_exit], exit_idx), weight[is_exit])
        probabilities = np.linalg.inv(system_matrix.T).T @ exit_weights
        i, j = np.nonzero(probabilities > 0)
        return pd.DataFrame(
            {
                "state": states[i],
                "next_state": exit_states[j],
                "weight": probabilities[i, j],
            }
        )

    return edges_df.groupBy("block").applyInPandas(solve_block, _TRANSITION_SCHEMA)


def _reroute_transitions(edges_df: DataFrame, exits_df: DataFrame) -> DataFrame:
    """Drop transitions from eliminated states and redirect transitions into them to their exits."""
    remaining_df = edges_df.join(
        exits_df.select("state").distinct(), "state", "left_anti"
    )
    joined_df = remaining_df.join(
        exits_df.toDF("next_state", "exit", "chance"), "next_state", "left"
    )
    next_state = F.when(F.isnull("chance"), F.col("next_state")).otherwise(
        F.col("exit")
    )
    weight = F.sum(F.col("weight") * F.coalesce("chance", F.lit(1.0))).alias("weight")
    return joined_df.groupBy("state", next_state.alias("next_state")).agg(weight)

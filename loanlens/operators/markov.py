"""Small Markov chains stored in array columns, one chain per row.

A distribution is an array of doubles. A transition matrix is an array of distributions, each
summing to one. States are zero-indexed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    element_at,
    lit,
    transform,
    when,
    zip_with,
)

from loanlens.functions.numbers import array_sum


def _one_hot(state: Column, template: Column) -> Column:
    """Return a one-hot vector for `state` with the same length as `template`."""
    return transform(template, lambda _, index: (index == state).cast("double"))


def _normalize(weights: Column, fallback_state: Column) -> Column:
    total = array_sum(weights)
    probabilities = transform(weights, lambda weight: weight / total)
    return when(total > 0, probabilities).otherwise(_one_hot(fallback_state, weights))


def transition_matrix(counts: Column, absorbing: int) -> Column:
    """Normalize transition counts to probabilities. `absorbing` and unobserved states self-loop."""

    def normalize_row(row: Column, state: Column) -> Column:
        return when(state == absorbing, _one_hot(state, row)).otherwise(
            _normalize(row, state)
        )

    return transform(counts, normalize_row)


def project_distributions(initial: Column, matrix: Column, steps: int) -> Column:
    """Return the state distributions after 0, 1, ... `steps` transitions from `initial`."""

    def apply_transition(distributions: Column, _: Column) -> Column:
        current = element_at(distributions, -1)

        def sum_inflow(_: Column, target: Column) -> Column:
            return array_sum(zip_with(current, matrix, lambda p, row: p * row[target]))

        return array_append(distributions, transform(current, sum_inflow))

    return aggregate(array_repeat(lit(0), steps), array(initial), apply_transition)


def absorption_probabilities(
    matrix: Column, passing: Sequence[int], goal: int, escape: int
) -> Column:
    """Return the probability of reaching `goal` before `escape` from each `passing` state.

    The transient states in `passing` are eliminated one at a time by redistributing their incoming
    probability over their outgoing transitions. This is exact after one step per state and avoids
    subtraction, so it is numerically stable for nearly absorbing states. A state with no exits
    cannot reach `goal` and is treated as transitioning to `escape`.
    """

    def eliminate_state(chain: Column, state: Column) -> Column:
        def mask_state(row: Column) -> Column:
            return transform(
                row, lambda p, target: when(target == state, 0.0).otherwise(p)
            )

        def redistribute(row: Column) -> Column:
            exit_probs = _normalize(mask_state(chain[state]), lit(escape))
            return zip_with(
                mask_state(row), exit_probs, lambda p, p_exit: p + row[state] * p_exit
            )

        return transform(chain, redistribute)

    reduced = aggregate(lit(list(passing)), matrix, eliminate_state)
    return transform(reduced, lambda row: row[goal])

"""Expected visits in an absorbing Markov chain, computed with a sparse iterative solver.

The expected visits to one state from all others are the solution of one linear system. States are
hash-partitioned into blocks, and each task solves the systems of one block. A task holds the
distinct transitions and a few vectors per state; no dense matrix or matrix product is ever formed.
"""

import math
import sys
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmarts.scratch import materialize

BLOCK_STATES = 64

TOLERANCE = 1e-14
MAX_SEARCH_DIRECTIONS = 40
MAX_STEPS = 10_000

_VISITS_SCHEMA = "state string, from_start double, from_itself double, win double"

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_expected_visits(transitions: DataFrame, start: str, goal: str) -> DataFrame:
    """Compute the expected visits and the probability of reaching ``goal`` for each ``state``.

    ``from_start`` and ``from_itself`` are the expected visits when starting from ``start`` and from
    the state itself. ``win`` is the probability of reaching ``goal`` from the state.

    ``transitions`` holds the probability (``value``) of moving from ``origin`` to ``target``. States
    with no outgoing transitions, such as ``goal``, are absorbing and are omitted from the result.
    Every state must be able to reach an absorbing state.
    """
    transitions = materialize(transitions)
    num_blocks = max(
        math.ceil(transitions.select("origin").distinct().count() / BLOCK_STATES), 1
    )

    def solve_block(block: pa.Table) -> pa.Table:
        chain = _Chain(
            *(block[name].to_pylist() for name in ("origin", "target", "value")), goal
        )
        states = block.filter(block["is_own"])["origin"].unique()
        state_indices = np.array(
            [chain.number[state] for state in states.to_pylist()], int
        )
        visits = chain.visits_to([*state_indices, chain.number[goal]])
        return pa.table(
            {
                "state": states,
                "from_start": visits[chain.number[start], :-1],
                "from_itself": visits[state_indices, np.arange(len(state_indices))],
                "win": visits[state_indices, -1],
            }
        )

    return (
        transitions.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .withColumn(
            "is_own", F.pmod(F.xxhash64("origin"), F.lit(num_blocks)) == F.col("block")
        )
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(solve_block, _VISITS_SCHEMA)
    )


class _Chain:
    """A sparse row-wise transition matrix, with states ordered by distance from absorption."""

    def __init__(
        self, origins: list[str], targets: list[str], probs: list[float], goal: str
    ):
        successors, predecessors = {}, {}
        for origin, target, prob in sorted(zip(origins, targets, probs, strict=True)):
            successors.setdefault(origin, {})[target] = prob
            predecessors.setdefault(target, []).append(origin)
        states = sorted({goal, *predecessors} - successors.keys())
        self.number = {state: index for index, state in enumerate(states)}
        for state in states:
            for origin in predecessors.get(state, ()):
                if origin not in self.number:
                    self.number[origin] = len(states)
                    states.append(origin)
        self.rows = [
            (
                index,
                np.array([self.number[t] for t in outgoing]),
                np.array(list(outgoing.values())),
            )
            for index, outgoing in enumerate(map(successors.get, states))
            if outgoing
        ]

    def visits_to(self, states: list[int]) -> np.ndarray:
        """Return the expected visits from every state (rows) to each of ``states`` (columns)."""
        rhs = np.zeros((len(self.number), len(states)))
        rhs[states, range(len(states))] = 1
        return _solve(self._less_next_step, self._sweep, rhs)

    def _less_next_step(self, values: np.ndarray) -> np.ndarray:
        result = values.copy()
        for state, targets, probs in self.rows:
            result[state] -= probs @ values[targets]
        return result

    def _sweep(self, values: np.ndarray) -> np.ndarray:
        """Run one Gauss-Seidel sweep, which propagates values along a whole path in one pass."""
        result = values.copy()
        for state, targets, probs in self.rows:
            result[state] += probs @ result[targets]
        return result


def _solve(matvec: Callable, preconditioner: Callable, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` per column with the generalised conjugate residual (GCR) method.

    Unlike plain Gauss-Seidel, GCR needs only a few extra iterations for a cycle with a very low
    exit probability.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    history = deque(maxlen=MAX_SEARCH_DIRECTIONS)
    for _ in range(MAX_STEPS):
        residual *= np.abs(residual).max(axis=0) > TOLERANCE
        if not residual.any():
            return solution
        direction = preconditioner(residual)
        mapped_direction = matvec(direction)
        for prev_direction, prev_mapped_direction in history:
            projection = np.einsum("ij,ij->j", mapped_direction, prev_mapped_direction)
            direction -= projection * prev_direction
            mapped_direction -= projection * prev_mapped_direction
        norm = np.linalg.norm(mapped_direction, axis=0)
        norm[norm == 0] = 1
        history.append((direction / norm, mapped_direction / norm))
        step_size = np.einsum("ij,ij->j", residual, mapped_direction) / norm**2
        solution += step_size * direction
        residual -= step_size * mapped_direction
    raise ArithmeticError(f"the chain has not been solved in {MAX_STEPS} steps")

"""Deterministic random sampling by row key, independent of partitioning and task retries.

`rand` would return different values after a repartition or executor loss. Hashing the key makes
every sample reproducible.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from keelwatch.functions.sql import case_when, sql_list

# A numeric constant or SQL expression.
Number = float | str

_RANDOM_BITS = 52


class KeyedRandom:
    """Random samples for the row identified by `keys`. Each `salt` gives an independent sample."""

    def __init__(self, seed: int, *keys: str):
        self._identity = ", ".join([f"{seed}L", *keys])

    def uniform(self, salt: str) -> str:
        """Sample uniformly from the open interval (0, 1)."""
        bits = f"shiftrightunsigned(xxhash64({self._identity}, '{salt}'), {64 - _RANDOM_BITS})"
        return f"(({bits} + 0.5D) / {2**_RANDOM_BITS}D)"

    def between(self, salt: str, low: Number, high: Number) -> str:
        """Sample uniformly between `low` and `high`."""
        return f"({low} + {self.uniform(salt)} * ({high} - ({low})))"

    def integer(self, salt: str, low: Number, high: Number) -> str:
        """Sample an integer from `low` to `high`, inclusive."""
        return f"({low} + floor({self.uniform(salt)} * (1L + {high} - ({low}))))"

    def one_of(
        self, salt: str, options: Sequence[str], first_n: str | None = None
    ) -> str:
        """Sample uniformly from `options`, or from only the first `first_n` of them."""
        return f"elt(int({self.integer(salt, 1, first_n or len(options))}), {sql_list(options)})"

    def weighted(self, salt: str, weights: Mapping[str, Number]) -> str:
        """Sample a key of `weights` with probability proportional to its weight."""
        *options, last_option = weights
        *thresholds, total_weight = accumulate(weights.values(), "{} + {}".format)
        sample = self.between(salt, 0, total_weight)
        return case_when(
            zip((f"{sample} < {threshold}" for threshold in thresholds), options),
            last_option,
        )

    def exponential(self, salt: str, mean: Number) -> str:
        """Sample from an exponential distribution."""
        return f"(-ln({self.uniform(salt)}) * ({mean}))"

    def normal(self, salt: str, mean: Number, stddev: float) -> str:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = f"sqrt({self.exponential(f'{salt} radius', 2)})"
        angle = self.between(f"{salt} angle", 0, "2 * pi()")
        return f"({mean} + {stddev} * {radius} * cos({angle}))"

    def beta(self, salt: str, a: float, b: int) -> str:
        """Sample from Beta(a, b) for integer `b`, as the product of Beta(a + j, 1) for j < b."""
        factors = (
            f"pow({self.uniform(f'{salt} {j}')}, 1D / {a + j})" for j in range(b)
        )
        return f"({' * '.join(factors)})"

    def poisson(self, salt: str, mean: Number) -> str:
        """Sample a Poisson count by inverse transform. Keep `mean` below 700 to avoid underflow."""
        # The tail probability beyond ten standard deviations is below the sampler's resolution.
        counts = f"sequence(1, int(({mean}) + 10 * sqrt({mean}) + 10))"
        initial_state = f"struct(0 AS count, exp(-({mean})) AS chance, {self.uniform(salt)} AS rest)"
        next_state = f"""struct(k AS count, state.chance * ({mean}) / k AS chance,
                          state.rest - state.chance AS rest)"""
        merge_fn = f"(state, k) -> if(state.rest > state.chance, {next_state}, state)"
        return f"aggregate({counts}, {initial_state}, {merge_fn}).count"

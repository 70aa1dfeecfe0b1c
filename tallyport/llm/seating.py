"""Table-count sampling and predictive probabilities for a Pitman-Yor Chinese restaurant process."""

from dataclasses import dataclass

import numpy as np

# Sample exactly up to this many customers per dish; use a normal approximation above it.
_MAX_EXACT_CUSTOMERS = 256

_DISHES_PER_BATCH = 4_096


@dataclass(frozen=True)
class PitmanYorParams:
    """The ``discount`` and ``strength`` hyperparameters shared by all restaurants of one level."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError("need a discount between 0 and 1 and a positive strength")

    def urge(self, total_tables: np.ndarray, parent_prob: np.ndarray) -> np.ndarray:
        """Return the unnormalized weight of a new table for a dish with the given ``parent_prob``."""
        return (self.strength + self.discount * total_tables) * parent_prob

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, given its customer and table counts."""
        weight = (
            customers - self.discount * tables + self.urge(total_tables, parent_prob)
        )
        return weight / (self.strength + total_customers)

    def draw_tables(
        self,
        customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Run one Gibbs step, resampling each dish's table count given its ``customers``.

        The seating arrangements of c customers at t tables have total weight
        S(c, t) * new_table_weight ** t, where S is the generalised Stirling number for the discount.
        Predictions depend only on t.
        """
        tables = np.minimum(customers, 1).astype(np.int64)
        new_table_weight = np.broadcast_to(new_table_weight, customers.shape)
        clipped_counts = customers.clip(max=_MAX_EXACT_CUSTOMERS + 1).astype(np.uint16)
        order = np.argsort(clipped_counts, kind="stable")
        offsets = np.searchsorted(
            clipped_counts[order], range(_MAX_EXACT_CUSTOMERS + 2)
        )

        log_stirling = np.zeros(1)
        for count in range(2, _MAX_EXACT_CUSTOMERS + 1):
            log_existing_table = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
            )
            for start in range(offsets[count], offsets[count + 1], _DISHES_PER_BATCH):
                batch_idx = order[
                    start : min(start + _DISHES_PER_BATCH, offsets[count + 1])
                ]
                log_weights = log_stirling[:, None] + np.outer(
                    np.arange(count), np.log(new_table_weight[batch_idx])
                )
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                tables[batch_idx] += (
                    cum_weights < rng.random(len(batch_idx)) * cum_weights[-1]
                ).sum(axis=0)

        approx_idx = order[offsets[-1] :]
        mean, variance = self._moments(
            customers[approx_idx] - 1.0, new_table_weight[approx_idx]
        )
        tables[approx_idx] = np.rint(1 + rng.normal(mean, np.sqrt(variance))).clip(
            1, customers[approx_idx]
        )
        return tables

    def _moments(
        self, customers: np.ndarray, new_table_weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the saddle-point mean and variance of the tables opened by additional customers."""
        discount = self.discount
        low = np.full(len(new_table_weight), -700.0)
        high = np.zeros(len(new_table_weight))
        for _ in range(60):
            middle = (low + high) / 2
            expected_customers = (
                -new_table_weight * np.expm1(middle) * np.exp((discount - 1) * middle)
            )
            low, high = np.where(
                expected_customers > customers, (middle, high), (low, middle)
            )
        mean = -new_table_weight / discount * np.expm1(discount * low)
        saddle_complement = np.exp(low)
        explained_variance = (
            customers
            * saddle_complement
            / (saddle_complement + (1 - discount) * (1 - saddle_complement))
        )
        return mean, np.maximum(mean - explained_variance, 0)

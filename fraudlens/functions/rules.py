"""The three heuristic fraud rules, expressed as predicates on the enriched view."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.functions.numeric import (
    is_finite,
    map_to_number,
    deterministic_random_bits,
)

# Typical payment amount for each merchant category.
BASELINE_AMOUNTS = {
    "Fuel": 55,
    "Parking": 18,
    "Maintenance": 250,
    "Tolls": 6,
    "CarWash": 14,
    "Food": 22,
    "Groceries": 80,
}
RULE_NAMES = ("high_amount", "far", "risky_web")

_RANDOM_BITS = 52


@dataclass(frozen=True)
class FraudRules:
    """Fraud rules and their settings. `web_rate` is the fraction of risky web payments to flag."""

    baselines: Mapping[str, int] = field(default_factory=BASELINE_AMOUNTS.copy)
    amount_factor: float = 3
    max_geo_delta: float = 1.0
    web_categories: tuple[str, ...] = ("Fuel", "CarWash")
    web_rate: float = 1.0
    seed: int = 42

    def baseline(self) -> Column:
        """Return the baseline amount for the row's category, or null if none is configured."""
        return map_to_number(self.baselines, "category")

    def high_amount(self) -> Column:
        """Check whether the amount exceeds `amount_factor` times the category baseline."""
        return F.col("amount") > self.baseline() * self.amount_factor

    def far(self) -> Column:
        """Check whether the distance to the merchant is finite and exceeds `max_geo_delta`."""
        return is_finite(F.col("geo_delta")) & (F.col("geo_delta") > self.max_geo_delta)

    def web_exposed(self) -> Column:
        """Check for a web payment in a category where payments are normally made in person."""
        return (F.col("channel") == "web") & F.col("category").isin(
            *self.web_categories
        )

    def web_draw(self) -> Column:
        """Return true with probability `web_rate`, deterministically for each `txn_id` and seed."""
        return (
            deterministic_random_bits("txn_id", self.seed, _RANDOM_BITS)
            < self.web_rate * 2**_RANDOM_BITS
        )

    def hits(self) -> dict[str, Column]:
        """Return each rule's predicate by name. Null or NaN inputs evaluate to false."""
        conditions = (
            self.high_amount(),
            self.far(),
            self.web_exposed() & self.web_draw(),
        )
        return {
            name: F.coalesce(hit, F.lit(False))
            for name, hit in zip(RULE_NAMES, conditions)
        }

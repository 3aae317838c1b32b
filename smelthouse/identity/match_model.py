"""Probabilistic record linkage for customers (Fellegi and Sunter, "A Theory for Record Linkage", 1969).

Each agreement level is weighted by the log ratio of its probability among matches (m) and non-matches (u). The
u probabilities are estimated from random pairs. The m probabilities are learned from unlabeled candidate pairs by
expectation maximisation. Spark generates and compares the pairs; fitting uses only the counts of a few
hundred agreement patterns.
"""

from __future__ import annotations

import math
import warnings
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.frames import count_by
from smelthouse.identity.duplicates import normalize_customers, link_groups
from smelthouse.operators.joins import Lookup, enrich
from smelthouse.operators.pairs import generate_pairs
from smelthouse.plans.layers import Layers
from smelthouse.storage.scratch import pin, materialize_with_aggregate

NAMES = ("first_name", "last_name")
FIELDS = (*NAMES, "birthdate", "gender", "country")

EQUAL = "equal"
CLOSE = "close"
DIFFERENT = "different"
MISSING = "missing"
MAX_CLOSE_EDIT_DISTANCE = 2

# Ids are compared if they match on all parts of any blocking key. Each key tolerates one wrong or missing field.
BLOCKING_KEYS = (
    ("first_name", "birthdate"),
    ("last_name", "birthdate"),
    ("first_name", "last_name", "gender", "country"),
    ("first_name", "last_name", "year(birthdate)"),
    ("first_name", "last_name", "month(birthdate)", "day(birthdate)"),
)

RANDOM_PAIRS_PER_CUSTOMER = 4
CUSTOMERS_PER_BUCKET = 10_000
MAX_ITERATIONS = 200

Pattern = tuple[str, ...]
Rates = dict[tuple[str, str], float]


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter model in base-2 log-odds: a ``prior`` for any pair plus ``weights`` per (field, level)."""

    prior: float
    weights: Mapping[tuple[str, str], float]

    @classmethod
    def fit(
        cls,
        candidates: Mapping[Pattern, int],
        non_matches: Mapping[Pattern, int],
        n_ids: int,
    ) -> MatchModel:
        """Fit the model to agreement pattern counts. Non-candidate pairs are assumed to be non-matches."""
        u_probs = _level_rates(non_matches)
        n_pairs = max(1, math.comb(n_ids, 2))
        matches = {
            pattern: float(n)
            for pattern, n in candidates.items()
            if DIFFERENT not in pattern
        }
        for _ in range(MAX_ITERATIONS):
            n_matches = sum(matches.values())
            model = cls(
                math.log2((n_matches + 0.5) / n_pairs),
                {
                    level: math.log2(m_prob / u_probs[level])
                    for level, m_prob in _level_rates(matches).items()
                },
            )
            matches = {
                pattern: n * model.probability(pattern)
                for pattern, n in candidates.items()
            }
            if math.isclose(
                sum(matches.values()), n_matches, rel_tol=1e-6, abs_tol=1e-6
            ):
                return model
        warnings.warn(
            f"the match model has not converged in {MAX_ITERATIONS} iterations",
            stacklevel=2,
        )
        return model

    def probability(self, pattern: Pattern) -> float:
        weight = sum(
            self.weights.get(level, 0.0) for level in zip(FIELDS, pattern, strict=True)
        )
        return 1 / (1 + 2 ** -(self.prior + weight))

    def score(self, comparisons_df: DataFrame) -> DataFrame:
        """Add the total ``match_weight`` and the match ``probability`` to each compared pair."""
        terms = (
            F.when(F.col(field) == level, weight).otherwise(0.0)
            for (field, level), weight in self.weights.items()
        )
        weighted_df = comparisons_df.withColumn("match_weight", sum(terms, F.lit(0.0)))
        return weighted_df.withColumn(
            "probability", 1 / (1 + F.pow(2.0, -(self.prior + F.col("match_weight"))))
        )


def scored_pairs(layers: Layers) -> DataFrame:
    """Return candidate pairs (``id_a`` < ``id_b``) with per-field agreement levels and match scores."""
    customers = normalize_customers(layers)
    non_null_count = sum((F.isnotnull(field).cast("int") for field in FIELDS), F.lit(0))
    most_complete_df = customers.groupBy("customer_id").agg(
        F.max(F.struct(non_null_count, *FIELDS)).alias("record")
    )
    records, n_ids = materialize_with_aggregate(most_complete_df, F.count("*"))

    lookups = [
        Lookup(
            records,
            F.col(f"id_{side}"),
            F.col("customer_id"),
            [F.col("record").alias(side)],
            unique=True,
        )
        for side in ("a", "b")
    ]
    candidates = pin(
        enrich(pin(_candidate_pairs(customers)), *lookups).select(
            "id_a", "id_b", *_agreement_levels()
        )
    )
    non_matches = _random_pairs(records, n_ids).select(*_agreement_levels())
    return MatchModel.fit(
        _pattern_counts(candidates), _pattern_counts(non_matches), n_ids
    ).score(candidates)


def _candidate_pairs(customers: DataFrame) -> DataFrame:
    """Return all id pairs that share a blocking key or match a deterministic rule. Block size is not capped."""

    def hash_key(key: tuple[str, ...]) -> Column:
        parts = [F.expr(part) for part in key]
        return F.when(
            F.least(*map(F.isnotnull, parts)), F.xxhash64(F.lit(" ".join(key)), *parts)
        )

    by_keys = customers.select(
        "customer_id", F.explode(F.array(*map(hash_key, BLOCKING_KEYS))).alias("group")
    ).dropna()
    by_rules = link_groups(customers).withColumn("group", F.xxhash64("group"))
    pairs = generate_pairs(
        pin(by_keys.unionByName(by_rules).distinct()), "group", "customer_id"
    )
    return pairs.select(F.col("a").alias("id_a"), F.col("b").alias("id_b")).distinct()


def _random_pairs(records: DataFrame, n_ids: int) -> DataFrame:
    """Sample pairs by bucketing and sorting records by id hash, then pairing each with the next few in its bucket."""
    id_hash = F.xxhash64("customer_id")
    window = Window.partitionBy(
        F.pmod(id_hash, F.lit(n_ids // CUSTOMERS_PER_BUCKET + 1))
    ).orderBy(id_hash)
    next_records = F.array(
        *[
            F.lead("record", offset + 1).over(window)
            for offset in range(RANDOM_PAIRS_PER_CUSTOMER)
        ]
    )
    windowed_df = records.select(
        F.col("record").alias("a"), next_records.alias("following")
    )
    return windowed_df.select("a", F.explode("following").alias("b")).filter(
        F.isnotnull("b")
    )


def _agreement_levels() -> list[Column]:
    """Return one column per field with the agreement level between records ``a`` and ``b``."""

    def compare_field(field: str) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        level = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
        if field in NAMES:
            level = level.when(F.levenshtein(a, b, MAX_CLOSE_EDIT_DISTANCE) >= 0, CLOSE)
        return level.otherwise(DIFFERENT).alias(field)

    return [compare_field(field) for field in FIELDS]


def _pattern_counts(comparisons_df: DataFrame) -> dict[Pattern, int]:
    return {
        tuple(pattern): n
        for *pattern, n in sorted(count_by(comparisons_df, *FIELDS).collect())
    }


def _level_rates(pattern_counts: Mapping[Pattern, float]) -> Rates:
    """Return the smoothed probability of each level per field. Missing values carry no evidence and are excluded."""
    rates = {}
    for position, field in enumerate(FIELDS):
        counts = Counter(
            dict.fromkeys(
                (EQUAL, CLOSE, DIFFERENT) if field in NAMES else (EQUAL, DIFFERENT), 0.5
            )
        )
        for pattern, n in pattern_counts.items():
            if pattern[position] != MISSING:
                counts[pattern[position]] += n
        rates |= {(field, level): n / counts.total() for level, n in counts.items()}
    return rates

"""Resampling of a corpus to target domain weights, with soft assignment of documents to domains.

A document with t tokens, posteriors p and sampling rate r contributes r * t * p to the expected token totals per
domain. Rates are initialized to 1 and fitted by projected-gradient least squares: each step updates them using
the gradient of the squared distance between totals and targets, then clips them to their bounds. The gradient is
preconditioned by the Gram matrix (domain overlap) of the unclipped documents (two-metric projection, Bertsekas,
1982), so a few steps suffice. A step that does not reduce the loss is rejected and retried with more damping.

Each step is one pass over the table and collects only aggregates to the driver. A rate update is the dot product
of the document's posteriors with a short step vector, so tasks replay the vectors and no rates need to be stored.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.llm.arrays import as_matrix
from smelthouse.llm.domains import DomainClassifier
from smelthouse.llm.texts import map_texts, unique_column_name, text_or_empty
from smelthouse.operators.joins import Lookup, enrich
from smelthouse.storage.scratch import pin

TOLERANCE = 1e-5
MAX_STEPS = 30
_DAMPING = 1e-4
_MIN_PROGRESS = 1e-4


@dataclass(frozen=True)
class SamplingRates:
    """The optimizer steps taken so far, replayed to compute sampling rates from posteriors."""

    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), min(1.0, self.max_rate))
        for step in self.steps:
            rates = (rates + posteriors @ step).clip(0, self.max_rate)
        return rates


def plan_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
) -> DataFrame:
    """Build a per-row sampling plan: ``doc_id``, ``draw``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``.

    The mixture targets ``epochs`` times the corpus token count. ``copies`` is the rate, stochastically rounded
    using ``draw``, a hash of the id and text. Duplicate rows, including those with a null id, are all counted and
    get identical results. Null or empty texts have no tokens and get a rate from their posteriors like any other
    text. Long texts are not truncated, other columns are ignored, and empty input gives an empty plan.
    """
    texts_df = documents.select("doc_id", _sampling_hash().alias("draw"), "text")
    posteriors_df = pin(
        map_texts(
            texts_df, classifier.predict, "n_tokens bigint, posteriors array<double>"
        )
    )
    rates = fit_rates(
        posteriors_df,
        [weights.get(domain, 0.0) for domain in classifier.domains],
        epochs,
        max_rate,
    )

    def add_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "rate", pa.array(rates.of(as_matrix(batch["posteriors"])))
            )

    rates_df = posteriors_df.mapInArrow(
        add_rates, posteriors_df.withColumn("rate", F.lit(None).cast("double")).schema
    )
    return rates_df.withColumn(
        "copies",
        F.floor(F.col("rate") + F.pmod("draw", F.lit(2**32)) / 2**32).cast("int"),
    )


def apply_mixture(documents: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Emit each row ``copies`` times, preserving all columns. Rows missing from the plan are emitted once."""
    copies_col = unique_column_name(documents, "copies")
    overrides_df = pin(
        plan_df.filter(F.col("copies") != 1)
        .select("doc_id", "draw", "copies")
        .distinct()
    )
    document_key, plan_key = (
        F.concat_ws(":", "doc_id", draw) for draw in (_sampling_hash(), "draw")
    )
    enriched_df = enrich(
        documents,
        Lookup(
            overrides_df,
            document_key,
            plan_key,
            [F.col("copies").alias(copies_col)],
            unique=True,
        ),
    )
    return enriched_df.withColumn(
        copies_col,
        F.explode(F.array_repeat(F.lit(0), F.coalesce(copies_col, F.lit(1)))),
    ).drop(copies_col)


def fit_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
) -> SamplingRates:
    """Fit sampling rates between 0 and ``max_rate`` from ``n_tokens`` and ``posteriors`` (one posterior per weight).

    The weight of a domain with no tokens is redistributed to the others. If the targets are infeasible, return
    the best fit found and warn with the remaining error.
    """
    if min(weights) < 0 or min(sum(weights), epochs, max_rate) <= 0:
        raise ValueError(
            "weights must not be negative; their sum, the epochs and the greatest rate must be positive"
        )
    rates = SamplingRates(max_rate)
    totals, gram = _moments(posteriors_df, rates, len(weights))
    effective_weights = np.where(totals > 0, weights, 0.0)
    if not effective_weights.any():
        return rates
    targets = effective_weights / effective_weights.sum() * epochs * gram.sum()
    unclipped_gram, gram = gram, gram + _DAMPING * np.diag(gram.diagonal())

    def compute_loss(domain_totals: np.ndarray) -> float:
        return (
            (targets - domain_totals) @ np.linalg.pinv(gram) @ (targets - domain_totals)
        )

    step_damping = 1.0
    for _ in range(MAX_STEPS):
        step = np.linalg.pinv(
            (1 - step_damping) * unclipped_gram + step_damping * gram
        ) @ (targets - totals)
        trial_rates = replace(rates, steps=(*rates.steps, step))
        trial_totals, trial_gram = _moments(posteriors_df, trial_rates, len(weights))
        if compute_loss(trial_totals) < (1 - _MIN_PROGRESS) * compute_loss(totals):
            rates = trial_rates
            totals = trial_totals
            unclipped_gram = trial_gram
            step_damping = step_damping / 16
        elif step_damping < 1:
            step_damping = min(step_damping * 64, 1.0)
        else:
            break
        if np.abs(targets - totals).max() <= TOLERANCE * targets.sum():
            break
    if (error := np.abs(targets - totals).max() / targets.sum()) > TOLERANCE:
        warnings.warn(
            f"the mixture misses a target by {error:.3%} of its tokens", stacklevel=2
        )
    return rates


def _moments(
    posteriors_df: DataFrame, rates: SamplingRates, n_domains: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected tokens per domain and the token-weighted Gram matrix of the unclipped rows' posteriors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = as_matrix(batch["posteriors"])
            domain_tokens = batch["n_tokens"].to_numpy() * posteriors.T
            row_rates = rates.of(posteriors)
            is_unclipped = (0 < row_rates) & (row_rates < rates.max_rate) | (
                not rates.steps
            )
            values = np.append(
                domain_tokens @ row_rates, (domain_tokens * is_unclipped) @ posteriors
            )
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    partial_sums_df = (
        posteriors_df.select("n_tokens", "posteriors")
        .dropna()
        .mapInArrow(compute_partial_sums, "place bigint, value double")
    )
    sums = np.zeros(n_domains + n_domains**2)
    for index, value in partial_sums_df.groupBy("place").sum("value").collect():
        sums[index] = value
    return sums[:n_domains], sums[n_domains:].reshape(n_domains, n_domains)


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id", text_or_empty())

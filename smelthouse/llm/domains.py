"""A text classifier that predicts a probability for each domain in a labelled dataset.

The model is a multinomial logistic regression on byte frequencies, text length, type-token ratio, and every term
in the training examples. A text's terms are its distinct words and their character n-grams, which let the model
generalise to unseen words with a known stem. Terms more strongly associated with a domain get a smaller ridge
penalty, so that the many uninformative terms do not outweigh the few informative ones.
"""

from __future__ import annotations

import string
import warnings
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.llm.arrays import (
    as_lists,
    as_matrix,
    lengths_to_offsets,
    changes,
    parent_indices,
    softmax,
)
from smelthouse.llm.lexicon import WORD_LEVEL, hash_features
from smelthouse.llm.texts import Words, map_texts, utf8_bytes, text_or_empty
from smelthouse.storage.scratch import pin, release_materialized

RIDGE = 3.0
GRAM_LENGTH = 6
TOLERANCE = 1e-5
MAX_STEPS = 500
# Approximate mean of p (1 - p) over the fitted examples. Only affects convergence speed.
_CURVATURE = 0.005
_LBFGS_HISTORY_SIZE = 5
_CHUNK_SIZE = 2**16
# Schema of a fitted classifier stored as a single row, with matrices flattened in column-major order.
_MODEL_SCHEMA = (
    "terms array<bigint>, term_weights array<double>, weights array<double>, intercepts array<double>, "
    "converged boolean"
)


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. Weights have one column per domain and one row per term hash or :func:`_features` column."""

    domains: tuple[str, ...]
    terms: pd.Index
    term_weights: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the whitespace-delimited token count and posterior domain probabilities for each text."""
        words = Words.of(texts)
        vocabulary, text_idx, word_idx = _word_occurrences(words)
        hashes, term_word_idx = _hash_terms(vocabulary)
        term_idx = self.terms.get_indexer(hashes)
        word_logits = _scatter_add(
            self.term_weights,
            term_idx[term_idx >= 0],
            term_word_idx[term_idx >= 0],
            len(vocabulary),
        )
        text_logits = _scatter_add(word_logits, word_idx, text_idx, len(texts))
        return words.counts, as_lists(
            softmax(
                text_logits + _features(texts, words) @ self.weights + self.intercepts
            )
        )


def train_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 5_000,
) -> DomainClassifier:
    """Train on up to ``max_examples`` documents, sampled by ID hash from ``labels`` (``doc_id``, ``domain``).

    Labels with a null, an unlisted domain or no matching document are ignored. Duplicate IDs resolve to the
    lexicographically smallest label and largest text. A domain with no examples always gets probability 0.
    If there are no examples at all, the classifier predicts a uniform distribution.

    Training needs far more memory than the fitted model, so it runs on an executor and only the weights are collected.
    """
    domains = tuple(domains)

    def fit(sample: pa.Table) -> pa.Table:
        model = _fit_model(sample.sort_by("doc_id"), domains, MAX_STEPS)
        # Python workers are reused, and later tasks may need this memory for NumPy.
        pa.default_memory_pool().release_unused()
        return model

    valid_labels = (
        labels.where(F.col("domain").isin(*domains))
        .groupBy("doc_id")
        .agg(F.min("domain").alias("domain"))
    )
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    texts_df = documents.select("doc_id", text_or_empty()).join(
        sampled_labels, "doc_id"
    )
    examples_df = pin(
        texts_df.groupBy("doc_id", "domain").agg(F.max("text").alias("text"))
    )

    features_df = map_texts(
        examples_df,
        _extract_words_and_features,
        "words array<string>, features array<double>",
    )
    model_table = features_df.groupBy().applyInArrow(fit, _MODEL_SCHEMA).toArrow()
    release_materialized(examples_df)
    if not len(model_table):
        weights = np.zeros(
            (
                as_matrix(_extract_words_and_features(pa.array([""]))[1]).shape[1],
                len(domains),
            )
        )
        return DomainClassifier(
            domains,
            pd.Index([], np.int64),
            weights[:0],
            weights,
            np.zeros(len(domains)),
        )
    if not model_table["converged"][0].as_py():
        warnings.warn(
            f"the domain classifier has not converged in {MAX_STEPS} steps",
            stacklevel=2,
        )
    terms, *matrices, intercepts = (
        column[0].values.to_numpy()
        for column in model_table.drop_columns("converged").columns
    )
    term_weights, weights = (
        values.reshape(-1, len(domains), order="F") for values in matrices
    )
    return DomainClassifier(domains, pd.Index(terms), term_weights, weights, intercepts)


def _extract_words_and_features(texts: pa.Array) -> list[pa.ListArray]:
    """Return the distinct words and dense features of each text."""
    words = Words.of(texts)
    vocabulary, text_idx, word_idx = _word_occurrences(words)
    distinct_words = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        vocabulary.take(word_idx),
    )
    return [distinct_words, as_lists(_features(texts, words))]


def _word_occurrences(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased, punctuation-trimmed vocabulary and the indices of each distinct (text, word) pair."""
    normalised = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation
    ).dictionary_encode()
    pair_keys = np.sort(
        words.text_numbers << 32 | normalised.indices.to_numpy()[words.codes]
    )
    pair_keys = pair_keys[changes(pair_keys)]
    return normalised.dictionary, pair_keys >> 32, pair_keys & 0xFFFFFFFF


def _hash_terms(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their n-grams, and the index of the source word for each hash."""
    hashes, term_word_idx = [], []
    for start, level in product(
        range(0, len(vocabulary) + 1, _CHUNK_SIZE), (WORD_LEVEL, GRAM_LENGTH)
    ):
        chunk_hashes, chunk_word_idx = hash_features(
            vocabulary.slice(start, _CHUNK_SIZE), level
        )
        hashes.append(chunk_hashes)
        term_word_idx.append((start + chunk_word_idx).astype(np.int32))
    return np.concatenate(hashes), np.concatenate(term_word_idx)


def _features(texts: pa.Array, words: Words) -> np.ndarray:
    """Return dense features per text: square-root byte frequencies, type-token ratio and log word count."""
    n_words = words.counts.clip(1)[:, None]
    pair_keys = np.sort(words.text_numbers << 32 | words.codes)
    n_distinct = np.bincount(pair_keys[changes(pair_keys)] >> 32, minlength=len(texts))[
        :, None
    ]
    data, offsets = utf8_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    byte_frequencies = byte_counts / np.diff(offsets).clip(1)[:, None]
    return np.hstack([np.sqrt(byte_frequencies), n_distinct / n_words, np.log(n_words)])


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Add each source row of ``values`` to its target row, equivalent to multiplying by a sparse matrix of ones."""
    sums = np.zeros((values.shape[1], n_targets))
    for total, column in zip(
        sums, np.ascontiguousarray(values.T, np.float64), strict=True
    ):
        for start in range(0, len(sources), _CHUNK_SIZE):
            np.add.at(
                total,
                targets[start : start + _CHUNK_SIZE],
                column.take(sources[start : start + _CHUNK_SIZE]),
            )
    return sums.T


def _term_scales(counts: np.ndarray) -> np.ndarray:
    """Compute a positive scale for each term from its per-domain counts: sqrt(chi-squared / total count)."""
    totals = counts.sum(axis=1, keepdims=True)
    priors = counts.sum(axis=0).clip(1) / max(counts.sum(), 1)
    # Exclude self-pairs, otherwise a term seen only once would look predictive of a small domain.
    weighted_pairs = (counts * (counts - 1) / priors).sum(axis=1, keepdims=True)
    chi_squared = (weighted_pairs / totals - (totals - 1)).clip(0) + 1e-2
    return np.sqrt(chi_squared / totals)


def _fit_model(
    examples: pa.Table, domains: tuple[str, ...], max_steps: int
) -> pa.Table:
    """Fit the model on ``domain``, ``words`` and ``features``, returning one row matching :data:`_MODEL_SCHEMA`."""
    y_true = examples["domain"].to_numpy()[:, None] == np.array(domains)
    logit_mask = np.where(y_true.any(axis=0), 0, -np.inf)
    text_idx = parent_indices(pc.list_value_length(examples["words"]).to_numpy())
    words = pc.list_flatten(examples["words"].combine_chunks()).dictionary_encode()
    word_idx = words.indices.to_numpy()
    n_words = len(words.dictionary)
    hashes, term_word_idx = _hash_terms(words.dictionary)
    terms = pa.array(hashes).dictionary_encode()
    term_idx, hashes = terms.indices.to_numpy(), terms.dictionary.to_numpy()

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return _scatter_add(
            _scatter_add(values, text_idx, word_idx, n_words),
            term_word_idx,
            term_idx,
            len(hashes),
        )

    def sum_by_example(values: np.ndarray) -> np.ndarray:
        return _scatter_add(
            _scatter_add(values, term_idx, term_word_idx, n_words),
            word_idx,
            text_idx,
            len(y_true),
        )

    counts = sum_by_term(y_true)
    scales = _term_scales(counts)

    features = as_matrix(examples["features"].combine_chunks())
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-2
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    n_dense = design.shape[1]
    ridge = np.full((n_dense + len(hashes), 1), RIDGE)
    ridge[n_dense - 1] = 1e-3
    dense_hessian_inv = np.linalg.inv(
        design.T @ design * _CURVATURE + np.diag(ridge[:n_dense, 0])
    )
    term_hessian_diag = (
        scales**2 * counts.sum(axis=1, keepdims=True) * _CURVATURE + RIDGE
    )

    def compute_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            design @ weights[:n_dense]
            + sum_by_example(scales * weights[n_dense:])
            + logit_mask
        )
        residuals = softmax(logits) - y_true
        cross_entropy = (np.logaddexp.reduce(logits, axis=1) - logits[y_true]).sum()
        gradient = ridge * weights
        penalty = _dot(gradient, weights) / 2
        gradient[:n_dense] += design.T @ residuals
        gradient[n_dense:] += scales * sum_by_term(residuals)
        return cross_entropy + penalty, gradient

    def precondition(gradient: np.ndarray) -> np.ndarray:
        step = gradient.copy(order="F")
        step[:n_dense] = dense_hessian_inv @ gradient[:n_dense]
        step[n_dense:] /= term_hessian_diag
        return step

    weights, converged = _minimize_lbfgs(
        compute_loss,
        precondition,
        np.zeros((len(ridge), len(domains)), order="F"),
        max_steps,
    )
    coefs = weights[: n_dense - 1] / std[:, None]
    intercepts = weights[n_dense - 1] - mean @ coefs + logit_mask
    params = {
        "terms": hashes,
        "term_weights": scales * weights[n_dense:],
        "weights": coefs,
        "intercepts": intercepts,
    }
    columns = {
        name: as_lists(values.ravel(order="F")[None]) for name, values in params.items()
    }
    return pa.table({**columns, "converged": [converged]})


def _minimize_lbfgs(
    loss_fn: Callable, precondition: Callable, x: np.ndarray, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Run L-BFGS from ``x`` and return the final iterate and whether it converged.

    ``loss_fn`` returns a strictly convex loss and its gradient; ``precondition`` applies an approximate inverse Hessian.
    """
    history, (loss, gradient) = deque(maxlen=_LBFGS_HISTORY_SIZE), loss_fn(x)
    for _ in range(max_steps):
        step, alphas = -gradient, []
        for delta_x, delta_grad, curvature in reversed(history):
            alphas.append(_dot(delta_x, step) / curvature)
            step -= alphas[-1] * delta_grad
        step = precondition(step)
        if history:
            _, delta_grad, curvature = history[-1]
            step *= curvature / _dot(delta_grad, precondition(delta_grad))
        for delta_x, delta_grad, curvature in history:
            step += (alphas.pop() - _dot(delta_grad, step) / curvature) * delta_x
        if -_dot(gradient, step) <= TOLERANCE * max(loss, 1):
            return x, True
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * _dot(gradient, step):
            step /= 2
        delta_x = step.astype(np.float32)
        delta_grad = (trial[1] - gradient).astype(np.float32)
        history.append((delta_x, delta_grad, _dot(delta_x, delta_grad)))
        x, (loss, gradient) = x + step, trial
    return x, False


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    return np.einsum("ij,ij", a, b, dtype=np.float64)

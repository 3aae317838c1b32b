"""Predict a product's line from its name, category and cost.

The model is a count-based naive Bayes classifier. Subtracting a product's own labels from the counts gives the
model trained without that product, so a single pass both predicts lines for unlabelled products and performs
leave-one-out cross-validation on the labelled ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.functions.money import total
from smelthouse.functions.text import match_key
from smelthouse.operators.joins import Lookup, enrich
from smelthouse.plans.layers import Layers
from smelthouse.plans.silver import PRODUCT_LINES
from smelthouse.storage.scratch import pin
from smelthouse.storage.sizes import materialize_unless_small

LINES = tuple(PRODUCT_LINES.values())

# Smoothing strength: a feature seen on this many labelled products is weighted equally with the class prior.
PRIOR_PRODUCTS = 30

_OWN_COLUMNS = [f"own_{index}" for index in range(len(LINES))]
_SEEN_COLUMNS = [f"seen_{index}" for index in range(len(LINES))]


def suggest_product_lines(layers: Layers) -> DataFrame:
    """Return every row of the product dimension with a ``suggested_line`` and the model's ``confidence`` in it."""
    # A duplicate category id fans one product out into several rows. They form one example and are held out together.
    example_id = F.xxhash64(
        match_key("product_number"), "product_name", "category_id", "product_cost"
    )
    products = layers.star.products.withColumn("example", example_id)
    label_counts = [
        F.count_if(F.col("product_line") == line).alias(own_col)
        for line, own_col in zip(LINES, _OWN_COLUMNS, strict=True)
    ]
    examples = pin(
        products.groupBy("example", _extract_features().alias("clues")).agg(
            *label_counts
        )
    )

    features = examples.select(
        "example", *_OWN_COLUMNS, F.explode("clues").alias("clue")
    )
    feature_counts = features.groupBy("clue").agg(
        *[
            F.sum(own_col).alias(seen_col)
            for own_col, seen_col in zip(_OWN_COLUMNS, _SEEN_COLUMNS, strict=True)
        ]
    )
    scores = _log_scores(examples.agg(*map(total, _OWN_COLUMNS)).first())
    predictions = (
        enrich(features, Lookup.by("clue", materialize_unless_small(feature_counts)))
        .groupBy("example")
        .agg(*[score.alias(line) for line, score in zip(LINES, scores, strict=True)])
        .select("example", *_prediction_columns())
    )
    scored_products = enrich(
        products, Lookup.by("example", materialize_unless_small(predictions))
    )
    return scored_products.select(
        "product_key", "product_number", "product_line", "suggested_line", "confidence"
    )


def _extract_features() -> Column:
    """Return a non-empty feature array: the words in the name, the category, and the log2 cost bucket."""
    words = F.regexp_extract_all(
        F.upper(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    category = F.concat_ws(" ", F.lit("category"), match_key("category_id"))
    cost_bucket = F.concat_ws(" ", F.lit("cost"), F.floor(F.log2("product_cost")))
    return F.array_union(words, F.array(category, cost_bucket))


def _log_scores(label_totals: Sequence[int]) -> list[Column]:
    """Build a leave-one-out log score per product line, aggregated over an example's features.

    The score is null if no other product is labelled with that line.
    """
    class_counts = [
        n - F.col(own_col)
        for n, own_col in zip(label_totals, _OWN_COLUMNS, strict=True)
    ]
    feature_counts = [
        F.col(seen_col) - F.col(own_col)
        for seen_col, own_col in zip(_SEEN_COLUMNS, _OWN_COLUMNS, strict=True)
    ]
    scores = []
    for class_count, feature_count in zip(class_counts, feature_counts, strict=True):
        prior = F.when(class_count > 0, F.try_divide(class_count, sum(class_counts)))
        posterior = (feature_count + PRIOR_PRODUCTS * prior) / (
            sum(feature_counts) + PRIOR_PRODUCTS
        )
        scores.append(F.max(F.ln(prior)) + F.sum(F.ln(posterior / prior)))
    return scores


def _prediction_columns() -> list[Column]:
    max_score = F.greatest(*LINES)
    predicted_line = F.coalesce(
        *[F.when(F.col(line) == max_score, line) for line in LINES]
    )
    softmax_denominator = sum(
        F.coalesce(F.exp(F.col(line) - max_score), F.lit(0.0)) for line in LINES
    )
    return [
        predicted_line.alias("suggested_line"),
        F.try_divide(F.lit(1.0), softmax_denominator).alias("confidence"),
    ]

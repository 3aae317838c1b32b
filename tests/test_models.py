"""Tests that evaluate the ML models on held-out data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.identity import match_model
from smelthouse.identity.queries import customer_duplicate_pairs, customer_match_model
from smelthouse.models import queries, recommendations
from smelthouse.models.demand import demand_forecast
from smelthouse.models.repeat_purchase import (
    repeat_purchase_scores,
    build_feature_snapshots,
)
from smelthouse.plans.layers import Layers, read_layers
from smelthouse.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from smelthouse.sources.tables import Tables
from tests.datasets import CLEAN_FEEDS, write_tables
from tests.support import to_multiset, create_duckdb_connection

KNOWN_CUSTOMER_SALES_SQL = "(FROM silver_sales SEMI JOIN crm_cust_info ON cst_id = sls_cust_id WHERE sls_order_dt >= '2000-01-01')"


def with_sales(layers: Layers, sales_df: DataFrame) -> Layers:
    return Layers.derive(
        Tables(lambda feed: sales_df if feed == SALES else layers.bronze[feed]),
        layers.run_time,
    )


def without_sales_after(layers: Layers, cutoff_date_key: int) -> Layers:
    return with_sales(
        layers, layers.bronze.sales.where(F.col("sls_order_dt") <= cutoff_date_key)
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_inertia_is_comparable_to_kmeans_with_random_restarts(
    spark, medium_dir
):
    segments_df = queries.customer_segments(spark, medium_dir)
    expected_features = create_duckdb_connection(medium_dir, "silver_sales").sql(
        f"""SELECT sls_cust_id, DATE '2025-01-01' - max(sls_order_dt), count(DISTINCT sls_order_dt),
            greatest(sum(sls_sales), 0) FROM {KNOWN_CUSTOMER_SALES_SQL} WHERE sls_order_dt <= '2025-01-01' GROUP BY 1"""
    )
    assert to_multiset(segments_df.drop("segment")) == to_multiset(
        expected_features.fetchall()
    )

    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "order_days", "spend"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    baseline_inertias = []
    for seed in range(10):
        baseline_labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(60):
            baseline_labels = squared_distances(points, baseline_labels).argmin(axis=1)
        baseline_inertias.append(
            squared_distances(points, baseline_labels).min(axis=1).sum()
        )

    distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    assert distances[np.arange(len(points)), labels].sum() < 1.05 * min(
        baseline_inertias
    )


def test_each_customer_gets_own_segment_when_fewer_customers_than_segments(
    spark, tmp_path
):
    segments_df = queries.customer_segments(
        spark, write_tables(tmp_path, **CLEAN_FEEDS)
    )
    assert to_multiset(segments_df.select("customer_id", "segment")) == to_multiset(
        [(1, 0), (2, 1)]
    )


def test_repeat_purchase_scores_beat_constant_and_recency_baselines_without_leakage(
    spark, medium_dir
):
    scores_df = queries.repeat_purchase_scores(spark, medium_dir)
    expected_outcomes = create_duckdb_connection(medium_dir, "silver_sales").sql(
        f"""SELECT sls_cust_id, DATE '2024-01-01' - max(sls_order_dt) FILTER (year(sls_order_dt) < 2024) AS recency,
            bool_or(sls_order_dt BETWEEN '2024-01-01' AND '2024-06-30')
        FROM {KNOWN_CUSTOMER_SALES_SQL} GROUP BY 1 HAVING recency IS NOT NULL"""
    )
    assert to_multiset(scores_df.drop("score")) == to_multiset(
        expected_outcomes.fetchall()
    )

    scores_pdf = scores_df.toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert (
        (scores_pdf.score - scores_pdf.bought_again) ** 2
    ).mean() < 0.8 * scores_pdf.bought_again.var()
    assert roc_auc(scores_pdf.score, scores_pdf.bought_again) > roc_auc(
        -scores_pdf.recency_days, scores_pdf.bought_again
    )

    train_layers = without_sales_after(read_layers(spark, medium_dir), 20231231)
    train_only_df = repeat_purchase_scores(
        train_layers, queries.LAST_YEAR_END, queries.LAST_DAY
    ).select("customer_id", "score")
    assert dict(train_only_df.collect()) == pytest.approx(
        dict(zip(scores_pdf.customer_id, scores_pdf.score, strict=True)), abs=1e-9
    )


def test_repeat_purchase_scores_are_valid_with_uninformative_training_data(
    spark, tmp_path
):
    scored_rows = queries.repeat_purchase_scores(
        spark, write_tables(tmp_path, **CLEAN_FEEDS)
    ).collect()
    assert [0 < row.score < 1 for row in scored_rows] == [True, True]


def test_forecast_beats_trailing_mean_baseline_without_leakage(spark, medium_dir):
    forecast_df = queries.category_demand_forecast(spark, medium_dir)
    expected_counts = create_duckdb_connection(medium_dir, "wide_sales").sql(
        """SELECT coalesce(upper(rtrim(category, ' ')), 'N/A'), DATE '2024-06-03' + ahead::INT AS target,
            count(*) FILTER (order_date = target), count(*) FILTER (DATE '2024-06-02' - order_date IN range(28)) / 28
        FROM (SELECT category, order_date, unnest(range(28)) AS ahead FROM wide_sales)
        GROUP BY 1, 2 HAVING bool_or(order_date BETWEEN '2021-01-01' AND '2024-06-02')"""
    )
    assert to_multiset(forecast_df.drop("forecast_lines")) == to_multiset(
        expected_counts.fetchall()
    )

    forecast_pdf = forecast_df.toPandas()
    squared_errors = (
        forecast_pdf[["forecast_lines", "baseline_lines"]]
        .sub(forecast_pdf.actual_lines, axis=0)
        .pow(2)
        .sum()
    )
    assert (forecast_pdf.forecast_lines >= 0).all()
    assert squared_errors.forecast_lines < squared_errors.baseline_lines

    train_layers = without_sales_after(read_layers(spark, medium_dir), 20240602)
    train_only_df = demand_forecast(train_layers, queries.FIRST_DAY, date(2024, 6, 2))
    assert to_multiset(train_only_df.drop("actual_lines")) == to_multiset(
        forecast_df.drop("actual_lines")
    )


def test_scores_and_forecast_are_robust_to_placeholder_order_date(spark, medium_dir):
    layers = read_layers(spark, medium_dir)
    skewed_order_date = F.expr(
        "if(hash(sls_ord_num, sls_prd_key) % 3 = 0, 20230415, sls_order_dt)"
    )
    layers = with_sales(
        layers, layers.bronze.sales.withColumn("sls_order_dt", skewed_order_date)
    )

    scores_pdf = repeat_purchase_scores(
        layers, queries.LAST_YEAR_END, queries.LAST_DAY
    ).toPandas()
    assert (
        (scores_pdf.score - scores_pdf.bought_again) ** 2
    ).mean() < scores_pdf.bought_again.var()

    forecast_pdf = demand_forecast(
        layers, queries.FIRST_DAY, date(2024, 6, 2)
    ).toPandas()
    squared_errors = (
        forecast_pdf[["forecast_lines", "baseline_lines"]]
        .sub(forecast_pdf.actual_lines, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.forecast_lines < squared_errors.baseline_lines


def repeated(layers: Layers, num_copies_expr: str) -> Layers:
    replicated_df = layers.bronze.sales.withColumn(
        "copy", F.expr(f"explode(sequence(1, {num_copies_expr}))")
    )
    return with_sales(layers, replicated_df.drop("copy"))


def test_forecast_adapts_to_tenfold_demand_increase(spark, medium_dir):
    layers = repeated(
        read_layers(spark, medium_dir), "if(sls_order_dt >= 20240405, 10, 1)"
    )
    forecast_pdf = demand_forecast(
        layers, queries.FIRST_DAY, date(2024, 6, 2)
    ).toPandas()
    squared_errors = (
        forecast_pdf[["forecast_lines", "baseline_lines"]]
        .sub(forecast_pdf.actual_lines, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.forecast_lines < squared_errors.baseline_lines
    assert forecast_pdf.forecast_lines.sum() == pytest.approx(
        forecast_pdf.actual_lines.sum(), rel=0.15
    )


def test_sales_spike_day_is_included_in_features_and_labels(spark, medium_dir):
    layers = read_layers(spark, medium_dir)
    baseline_rows, spike_rows = (
        sorted(
            build_feature_snapshots(
                input_layers, queries.LAST_YEAR_END, queries.LAST_DAY
            ).collect()
        )
        for input_layers in (
            layers,
            repeated(layers, "if(sls_order_dt = 20230415, 300, 1)"),
        )
    )
    last_ordered_on_spike_day = [
        row
        for row in spike_rows
        if row.now.recency_days == (date(2024, 1, 1) - date(2023, 4, 15)).days
    ]
    assert spike_rows == baseline_rows
    assert last_ordered_on_spike_day and all(
        row.earlier[1].bought_again for row in last_ordered_on_spike_day
    )


def test_product_line_imputation_beats_majority_class_baseline(spark, medium_dir):
    predictions_df = queries.product_line_imputation(spark, medium_dir)
    products = create_duckdb_connection(medium_dir, "dim_products").table(
        "dim_products"
    )
    passthrough_cols = ("product_key", "product_number", "product_line")
    assert to_multiset(predictions_df.select(*passthrough_cols)) == to_multiset(
        products.select(*passthrough_cols).fetchall()
    )

    predictions_pdf = predictions_df.toPandas()
    labelled_pdf = predictions_pdf[predictions_pdf.product_line != "n/a"]
    assert set(predictions_pdf.suggested_line) <= set(labelled_pdf.product_line)
    assert predictions_pdf.confidence.between(0, 1).all()
    baseline_accuracy = labelled_pdf.product_line.value_counts(normalize=True).max()
    assert (
        labelled_pdf.suggested_line == labelled_pdf.product_line
    ).mean() > baseline_accuracy + 0.3


def test_product_line_imputation_excludes_own_label(spark, tmp_path):
    product_rows = [
        (1, "SH-DT-A", "Crag Tent", 5, "M", datetime(2020, 1, 1), None),
        (2, "SH-DT-B", "Lane Tent", 5, "R", datetime(2020, 1, 1), None),
        (3, None, None, None, None, None, None),
    ]
    predictions_df = queries.product_line_imputation(
        spark, write_tables(tmp_path, **{PRODUCTS: product_rows})
    )
    prediction_by_label = dict(
        predictions_df.select("product_line", "suggested_line").collect()
    )
    assert (prediction_by_label["Mountain"], prediction_by_label["Road"]) == (
        "Road",
        "Mountain",
    )
    assert prediction_by_label["n/a"] in ("Road", "Mountain")


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_recommendations_are_complete_exclude_past_purchases_and_beat_best_sellers(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    purchases = create_duckdb_connection(
        data_dir, "silver_sales", "silver_products"
    ).sql(
        f"""SELECT DISTINCT sls_cust_id AS buyer, upper(rtrim(sls_prd_key, ' ')) AS item, year(sls_order_dt) AS year
        FROM {KNOWN_CUSTOMER_SALES_SQL} WHERE item IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products)"""
    )
    train_pdf = purchases.filter("year < 2024").df()
    holdout_pdf = purchases.filter("year = 2024").df()
    past_purchases = train_pdf.groupby("buyer")["item"].agg(set)
    best_sellers = list(
        train_pdf.groupby("item")
        .buyer.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    offers_pdf = (
        queries.product_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("offer_rank")
    )
    offers_by_customer = dict(list(offers_pdf.groupby("customer_id")))
    assert set(offers_by_customer) == {
        customer_id
        for customer_id, items in past_purchases.items()
        if len(items) < len(best_sellers)
    }
    for customer_id, customer_offers_pdf in offers_by_customer.items():
        candidate_items = set(best_sellers) - past_purchases[customer_id]
        assert list(customer_offers_pdf.offer_rank) == list(
            range(1, min(5, len(candidate_items)) + 1)
        )
        assert (
            customer_offers_pdf.product_number.is_unique
            and set(customer_offers_pdf.product_number) <= candidate_items
        )
        assert (
            customer_offers_pdf.score.is_monotonic_decreasing
            and np.isfinite(customer_offers_pdf.score).all()
        )

    if len(past_purchases) >= 1_000:
        holdout_pairs = set(zip(holdout_pdf.buyer, holdout_pdf["item"], strict=True))
        baseline_pairs = {
            (customer_id, item)
            for customer_id in offers_by_customer
            for item in [
                i for i in best_sellers if i not in past_purchases[customer_id]
            ][:5]
        }
        assert len(
            holdout_pairs
            & set(zip(offers_pdf.customer_id, offers_pdf.product_number, strict=True))
        ) > 1.5 * len(holdout_pairs & baseline_pairs)


def test_recommendations_match_brute_force_ranking(spark, medium_dir):
    layers = read_layers(spark, medium_dir)
    purchases_df = recommendations._purchases(layers, queries.LAST_YEAR_END)
    purchases_pdf = purchases_df.join(
        recommendations._customer_profiles(purchases_df, layers), "customer_id"
    ).toPandas()
    counts = pd.crosstab(purchases_pdf.taste, purchases_pdf.product_number)
    weights = counts + counts.sum() * recommendations.PRIOR_PURCHASES / len(
        purchases_pdf
    )
    rankings = {
        profile: list(row.sort_values(ascending=False, kind="stable").index)
        for profile, row in weights.iterrows()
    }
    expected = [
        (customer_id, rank, product)
        for (customer_id, profile), purchased in purchases_pdf.groupby(
            ["customer_id", "taste"]
        )
        .product_number.agg(set)
        .items()
        for rank, product in enumerate(
            [product for product in rankings[profile] if product not in purchased][:5],
            1,
        )
    ]
    assert to_multiset(
        queries.product_recommendations(spark, medium_dir).drop("score")
    ) == to_multiset(expected)


def test_match_model_scores_all_rule_based_matches(spark, medium_dir):
    rule_matches_df = customer_duplicate_pairs(spark, medium_dir).select("id_a", "id_b")
    assert to_multiset(rule_matches_df) <= to_multiset(
        customer_match_model(spark, medium_dir).select("id_a", "id_b")
    )


def test_three_ids_for_same_person_produce_three_pairs(spark, tmp_path):
    # A synthetic customer who changed their surname twice.
    surnames = {1: "Aldervik", 2: "Brennhof", 3: "Castellane"}
    tables = {
        CUSTOMERS: [
            (n, f"KD{n}", "Imrie", surname, "S", None, None)
            for n, surname in surnames.items()
        ],
        DEMOGRAPHICS: [(f"KD{n}", date(1980, 2, 3), None) for n in surnames],
    }
    scores_df = customer_match_model(spark, write_tables(tmp_path, **tables))
    assert to_multiset(scores_df.select("id_a", "id_b")) == to_multiset(
        [(1, 2), (1, 3), (2, 3)]
    )


def test_match_model_warns_when_fit_does_not_converge():
    all_equal = (match_model.EQUAL,) * 5
    all_different = (match_model.DIFFERENT,) * 5
    with mock.patch.object(match_model, "MAX_ITERATIONS", 1), pytest.warns(
        UserWarning, match="not converged"
    ):
        match_model.MatchModel.fit(
            {all_equal: 10, all_different: 90},
            {all_equal: 50, all_different: 50},
            n_ids=100,
        )


def test_match_model_detects_injected_duplicates_with_high_precision_and_recall(
    spark, tmp_path
):
    # Synthetic customers. The last 150 duplicate the first 150, most with a typo, a new surname or a missing value.
    rng = random.Random(8)
    first_names, last_names = (
        ["".join(rng.choices("aeiouklmnrst", k=7)) for _ in range(n)] for n in (60, 400)
    )
    people = [
        {
            "first": rng.choice(first_names),
            "last": rng.choice(last_names),
            "born": date(1950, 1, 1) + timedelta(days=rng.randrange(18_000)),
            "gender": rng.choice("FM"),
            "country": rng.choice(["DE", "US", "Chile", "Japan"]),
        }
        for _ in range(2_000)
    ]
    for person in people[:150]:
        typos = [{"last": person["last"][1:]}, {"first": person["first"] + "x"}]
        people.append(
            person | rng.choice([{}, *typos, {"last": "Newname"}, {"country": ""}])
        )
    people_with_ids = list(enumerate(people))
    tables = {
        CUSTOMERS: [
            (n, f"KD{n}", p["first"], p["last"], "S", p["gender"], None)
            for n, p in people_with_ids
        ],
        DEMOGRAPHICS: [(f"KD{n}", p["born"], None) for n, p in people_with_ids],
        LOCATIONS: [(f"KD{n}", p["country"]) for n, p in people_with_ids],
    }
    tables[CUSTOMERS] += [
        (n, None, None, "", None, None, None) for n in range(5_000, 5_020)
    ]

    scored_rows = customer_match_model(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    predicted_pairs = {
        (row.id_a, row.id_b) for row in scored_rows if row.probability > 0.5
    }
    true_pairs = {(n, n + 2_000) for n in range(150)}
    assert len(scored_rows) > len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * max(
        len(true_pairs), len(predicted_pairs)
    )

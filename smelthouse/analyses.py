"""Registry of the audits, reports and models that can be run by name on a published warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from smelthouse.estimates import buyers, sketches
from smelthouse.identity import duplicates, match_model
from smelthouse.models import (
    demand,
    product_lines,
    recommendations,
    repeat_purchase,
    segments,
)
from smelthouse.plans.layers import Layers
from smelthouse.quality import checks, order_lines, reconciliation, scorecards, star
from smelthouse.quality.profile import profile_columns
from smelthouse.reports import customers, fulfilment, products, revenue


def _score_next_half_year(layers: Layers) -> DataFrame:
    return repeat_purchase.repeat_purchase_scores(
        layers, layers.today, layers.today + timedelta(weeks=26)
    )


def _forecast_from_today(layers: Layers) -> DataFrame:
    return demand.demand_forecast(
        layers, layers.today - timedelta(days=5 * demand.YEAR_DAYS), layers.today
    )


ANALYSES: dict[str, Callable[[Layers], DataFrame]] = {
    **scorecards.PASS_OR_FAIL_CHECKS,
    "check_code_domains": checks.code_domains,
    "check_code_mappings": checks.code_mappings,
    "check_gender_sources": checks.gender_sources,
    "check_references_null_aware": checks.references_null_aware,
    "check_star_integrity": star.integrity,
    "double_counted_sales": star.double_counted_sales,
    "quality_report_silver": scorecards.recheck_silver,
    "layer_reconciliation": reconciliation.monthly_totals,
    "sales_repair_impact": reconciliation.repair_impact,
    "dropped_customer_records": reconciliation.dropped_customer_records,
    "product_end_date_audit": reconciliation.end_date_changes,
    "source_coverage": reconciliation.source_coverage,
    "category_coverage": reconciliation.category_coverage,
    "column_profile": lambda layers: profile_columns(layers.bronze),
    "order_consistency": order_lines.inconsistent_orders,
    "sales_price_outliers": order_lines.price_outliers,
    "sales_audit_sample": order_lines.audit_sample,
    "monthly_sales_trend": revenue.monthly_trend,
    "revenue_bridge": revenue.bridge,
    "category_sales_rollup": revenue.category_rollup,
    "demographic_sales_cube": revenue.demographic_cube,
    "top_products_by_country": products.top_by_country,
    "product_report": products.summary,
    "sales_at_product_version": products.margins_at_order_date,
    "products_bought_together": products.bought_together,
    "customer_report": customers.summary,
    "customer_abc_classes": customers.abc_classes,
    "cohort_retention": customers.cohort_retention,
    "shipping_lead_times": fulfilment.lead_times,
    "daily_order_backlog": fulfilment.daily_backlog,
    "approx_column_cardinality": lambda layers: sketches.column_cardinalities(
        layers.bronze
    ),
    "approx_distinct_buyers": lambda layers: buyers.buyers_per_period(
        buyers.daily_sketches(layers.silver.sales)
    ),
    "approx_order_value_quantiles": sketches.order_value_percentiles,
    "approx_hot_keys": sketches.dominant_sales_keys,
    "customer_duplicate_pairs": duplicates.duplicate_pairs,
    "customer_identity_clusters": duplicates.identity_clusters,
    "customer_match_model": match_model.scored_pairs,
    "customer_segments": segments.customer_segments,
    "repeat_purchase_scores": _score_next_half_year,
    "category_demand_forecast": _forecast_from_today,
    "product_line_imputation": product_lines.suggest_product_lines,
    "product_recommendations": lambda layers: recommendations.recommend(
        layers, layers.today
    ),
}

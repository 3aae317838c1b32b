"""Pre-load checks that compare a new delivery with the existing raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import explode_entries, union_all, union_with_label
from smelthouse.functions.money import total
from smelthouse.functions.text import is_padded
from smelthouse.operators.checks import count_violations
from smelthouse.quality import rules
from smelthouse.schemas import BRONZE_SCHEMAS, FEEDS, SALES, TEXT
from smelthouse.sources.tables import Tables

# With about 50 rates compared at once, this threshold gives one false positive per 300 deliveries.
DRIFT_Z_SCORE = 4.0
# On billions of rows almost any change is statistically significant, so also require a minimum effect size.
MIN_RATE_CHANGE = 0.01
MAX_REJECT_RATE = 0.05


def detect_drift(
    current: Tables, delivered: Tables, rejected: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Compare violation rates in the current tables and the delivery, and flag significant changes.

    The feeds always contain bad data, so the pass/fail checks always report violations. A sharp change in a rate
    indicates that a source system has changed. A feed is also flagged if it previously had rows and now has no
    accepted rows, or if its share of ``rejected`` rows is too high.
    """

    def count_feed_violations(tables: Tables) -> DataFrame:
        return union_with_label(
            "table_name",
            {
                feed: count_violations(tables[feed], _violation_conditions(feed))
                for feed in FEEDS
            },
        )

    def sum_for_side(side: str, count_col: str) -> Column:
        return total(F.when(F.col("side") == side, F.col(count_col)))

    sides = {
        "current": count_feed_violations(current),
        "delivered": count_feed_violations(delivered),
    }
    rates = {
        side: F.try_divide(
            sum_for_side(side, "n_violations"), sum_for_side(side, "n_rows")
        )
        for side in sides
    }
    pooled_rate = F.try_divide(F.sum("n_violations"), F.sum("n_rows"))
    variance = sum(
        F.try_divide(pooled_rate * (1 - pooled_rate), sum_for_side(side, "n_rows"))
        for side in sides
    )
    z_score = F.try_divide(rates["delivered"] - rates["current"], F.sqrt(variance))
    has_drifted = (F.abs("z_score") > DRIFT_Z_SCORE) & (
        F.expr("abs(delivered_rate - current_rate)") >= MIN_RATE_CHANGE
    )
    drift_df = (
        union_with_label("side", sides)
        .groupBy("table_name", "check_name")
        .agg(
            *[rate.alias(f"{side}_rate") for side, rate in rates.items()],
            z_score.alias("z_score"),
        )
        .withColumn("drifted", has_drifted)
    )
    volume_metrics = {
        feed: _compute_volume_metrics(
            current[feed], delivered[feed], (rejected or {}).get(feed)
        )
        for feed in FEEDS
    }
    return union_all([drift_df, union_with_label("table_name", volume_metrics)]).fillna(
        False, "drifted"
    )


def _compute_volume_metrics(
    current: DataFrame, accepted: DataFrame, rejected: DataFrame | None
) -> DataFrame:
    sides = {
        "current": current,
        "accepted": accepted,
        "rejected": accepted.limit(0) if rejected is None else rejected,
    }
    labeled_df = union_with_label(
        "side", {side: df.select() for side, df in sides.items()}
    )
    counts_df = labeled_df.agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in sides]
    )
    was_empty = F.col("current") == 0
    is_empty = F.col("accepted") == 0
    null_rate = F.lit(None).cast("double")
    reject_rate = F.try_divide("rejected", F.col("accepted") + F.col("rejected"))

    def build_metric(
        current_rate: Column, delivered_rate: Column, drifted: Column
    ) -> dict[str, Column]:
        return {
            "current_rate": current_rate.cast("double"),
            "delivered_rate": delivered_rate.cast("double"),
            "drifted": drifted,
        }

    checks = {
        "empty feed": build_metric(was_empty, is_empty, is_empty & ~was_empty),
        "rejected lines": build_metric(
            null_rate, reject_rate, reject_rate > MAX_REJECT_RATE
        ),
    }
    return counts_df.select(explode_entries("check_name", checks))


def compute_refresh_impact(current: Tables, delivered: Tables) -> DataFrame:
    """Count the raw rows, including duplicates, that a full refresh from the delivery would keep, remove and add.

    A full refresh deletes any rows missing from the delivery. A high removal count means that the delivery is
    partial and should be merged instead.
    """

    def diff_feed(feed: str) -> DataFrame:
        combined_df = union_with_label(
            "side", {"before": current[feed], "after": delivered[feed]}
        )
        counts_df = combined_df.groupBy(*BRONZE_SCHEMAS[feed].names).agg(
            *[
                F.count_if(F.col("side") == side).alias(side)
                for side in ("before", "after")
            ]
        )
        n_retained = F.least("before", "after")
        return counts_df.agg(
            total(n_retained).alias("rows_kept"),
            total(F.col("before") - n_retained).alias("rows_removed"),
            total(F.col("after") - n_retained).alias("rows_added"),
        )

    return union_with_label("table_name", {feed: diff_feed(feed) for feed in FEEDS})


def _violation_conditions(feed: str) -> dict[str, Column]:
    fields = BRONZE_SCHEMAS[feed].fields
    null_checks = {f"null {field.name}": F.isnull(field.name) for field in fields}
    padding_checks = {
        f"padded {field.name}": is_padded(F.col(field.name))
        for field in fields
        if field.dataType == TEXT
    }
    if feed != SALES:
        return null_checks | padding_checks
    return {
        **null_checks,
        **padding_checks,
        "unusable order date": rules.order_date_violation().isNotNull(),
        "misordered dates": rules.has_misordered_dates(),
        "broken measures": rules.has_invalid_measures(),
    }

"""Campaign audiences: customers selected by segment, interests and average spend.

The input is a segmented snapshot that includes the interests column. Interests are matched as literal,
case-sensitive substrings, so ``COCUK`` also matches ``AKTIFCOCUK``.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.functions.money import decimal_total
from patronlens.operators.cleaning import nan_to_null
from patronlens.operators.joins import lookup_join
from patronlens.operators.rfm import SEGMENTS
from patronlens.operators.snapshot import INTERESTS_COLUMN, add_omnichannel_totals
from patronlens.operators.snapshot_merge import get_latest_exports


@dataclass(frozen=True)
class Audience:
    """Customers in any of the segments who have any of the interests."""

    segments: Sequence[str]
    interests: Sequence[str]

    def includes(self) -> Column:
        """Return a null-safe membership predicate. It is false for customers with null interests."""
        has_interest = reduce(
            operator.or_,
            map(F.col(INTERESTS_COLUMN).contains, self.interests),
            F.lit(False),
        )
        return (F.col("segment").isin(list(self.segments)) & has_interest).eqNullSafe(
            True
        )


# The two default campaign audiences. The categories are women (KADIN), men (ERKEK) and children (COCUK).
AUDIENCES = {
    "new_brand": Audience(("champions", "loyal_customers"), ("KADIN",)),
    "discount": Audience(
        ("cant_loose_them", "hibernating", "new_customers"), ("ERKEK", "COCUK")
    ),
}


def select_audience_members(segmented: DataFrame, audience: Audience) -> DataFrame:
    """Return the customer ID and segment of each audience member."""
    return segmented.filter(audience.includes()).select("customer_id", "segment")


def flag_audiences(
    segmented: DataFrame, audiences: Mapping[str, Audience] = AUDIENCES
) -> DataFrame:
    """Add one boolean column per audience."""
    return segmented.withColumns(
        {name: audience.includes() for name, audience in audiences.items()}
    )


def membership_changes(
    before: DataFrame, after: DataFrame, audiences: Mapping[str, Audience] = AUDIENCES
) -> DataFrame:
    """Return the customers ``added`` to or ``removed`` from each audience between two segmentations."""
    member_flags = F.array(*[audience.includes() for audience in audiences.values()])
    old = before.select(
        "customer_id", F.col("segment").alias("old_segment"), member_flags.alias("was")
    )
    new = after.select(
        "customer_id", F.col("segment").alias("new_segment"), member_flags.alias("now")
    )
    joined = old.join(new, "customer_id", "full").select(
        "*", F.posexplode(F.lit(list(audiences))).alias("i", "audience")
    )
    return joined.filter("(was[i] IS TRUE) != (now[i] IS TRUE)").selectExpr(
        "audience",
        "customer_id",
        "IF(now[i], 'added', 'removed') AS change_type",
        "old_segment",
        "new_segment",
    )


def match_campaign_briefs(
    segmented: DataFrame, campaigns: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per campaign brief and matching customer, with ``average_spend`` and ``extra_cols``.

    A null list or threshold in a brief disables that filter, and an empty list matches no customers. Briefs are
    exploded by segment, so each customer is joined only to the briefs that target their segment.
    """
    target_segments = F.array_distinct(
        F.coalesce("segments", F.lit(list(SEGMENTS.values())))
    )
    briefs = nan_to_null(campaigns).select(
        "campaign_id",
        F.explode(target_segments).alias("segment"),
        "interests",
        "min_average_spend",
    )
    customers = segmented.selectExpr(
        "customer_id",
        "segment",
        INTERESTS_COLUMN,
        "IF(frequency > 0, monetary / frequency, NULL) AS average_spend",
        *extra_cols,
    )
    return (
        lookup_join(customers, briefs, ["segment"])
        .filter("min_average_spend IS NULL OR average_spend > min_average_spend")
        .filter(
            f"interests IS NULL OR exists(interests, interest -> contains({INTERESTS_COLUMN}, interest))"
        )
        .select("campaign_id", "customer_id", "segment", "average_spend", *extra_cols)
    )


def campaign_sizes(members: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count the customers in each campaign, returning 0 for campaigns with no matches."""
    counts = members.groupBy("campaign_id").agg(F.count("*").alias("customers"))
    return (
        campaigns.select("campaign_id", "title")
        .join(counts, "campaign_id", "left")
        .fillna(0, ["customers"])
    )


def measure_response(
    segmented: DataFrame, updates: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute post-snapshot buyers and spend per campaign, with one row for its audience and one for non-members.

    A customer is a buyer if their latest update has non-null totals and more orders than the snapshot. Only members
    are joined to campaigns; non-member metrics are derived by subtracting the audience from the overall totals.
    """
    latest = add_omnichannel_totals(get_latest_exports(updates)).selectExpr(
        "master_id AS customer_id",
        "order_num_total AS orders",
        "customer_value_total AS spend",
    )
    customers = materialize(
        segmented.join(latest, "customer_id", "left")
        .withColumn(
            "bought", F.expr("int((orders > frequency AND spend IS NOT NULL) IS TRUE)")
        )
        .select(
            "customer_id",
            "segment",
            INTERESTS_COLUMN,
            "frequency",
            "monetary",
            "spend",
            "bought",
        )
    )
    metrics = {
        "customers": F.count("*"),
        "buyers": F.expr("count_if(bought = 1)"),
        "added_spend": decimal_total("bought", "spend")
        - decimal_total("bought", "monetary"),
    }
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    totals = customers.agg(*aggregates).first()
    members = match_campaign_briefs(
        customers, campaigns, ["monetary", "spend", "bought"]
    ).groupBy("campaign_id")
    groups = campaigns.select("campaign_id").join(
        members.agg(*aggregates), "campaign_id", "left"
    )
    groups = groups.withColumn("in_audience", F.explode(F.lit([True, False])))

    def build_group_metric(name: str) -> Column:
        audience_value = F.coalesce(name, F.lit(0))
        return (
            F.when(F.col("in_audience"), audience_value)
            .otherwise(F.lit(totals[name]) - audience_value)
            .alias(name)
        )

    return groups.select(
        "campaign_id", "in_audience", *map(build_group_metric, metrics)
    ).selectExpr(
        "* EXCEPT (added_spend)",
        "double(added_spend) AS added_spend",
        "try_divide(buyers, customers) AS response_rate",
        "try_divide(double(added_spend), customers) AS spend_per_customer",
    )

"""Jobs that select campaign audiences and export them as id lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize
from patronlens.operators import audiences
from patronlens.operators.audiences import AUDIENCES
from patronlens.operators.joins import attach_attributes
from patronlens.operators.rfm import segment_snapshot
from patronlens.operators.snapshot import INTERESTS_COLUMN
from patronlens.operators.snapshot_merge import apply_snapshot_updates
from patronlens.plans.ingest import snapshot_csv_ingest
from patronlens.sources.exports import JobOutput, write_csv
from patronlens.sources.tables import read_table


def _segment_with_interests(snapshot: DataFrame) -> DataFrame:
    return segment_snapshot(snapshot, keep=[INTERESTS_COLUMN])


def _export_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    members = audiences.select_audience_members(
        _segment_with_interests(read_table(spark, data_dir, "customer_snapshot")),
        AUDIENCES[name],
    )
    JobOutput(spark, output_dir).ids(f"{name}_audience", members, "master_id")
    return members


def new_brand_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the brand launch audience: champions and loyal customers interested in women's categories."""
    return _export_audience(spark, data_dir, output_dir, "new_brand")


def discount_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the discount audience: lapsed and new customers interested in men's or children's categories."""
    return _export_audience(spark, data_dir, output_dir, "discount")


def segmented_customer_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot customer's segment with their order channel and interests, for defining new audiences."""
    snapshot = read_table(spark, data_dir, "customer_snapshot")
    segments = segment_snapshot(snapshot).select("customer_id", "rfm_score", "segment")
    return attach_attributes(segments, snapshot, ["order_channel", INTERESTS_COLUMN])


def campaign_audiences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the id list and audience size for every campaign brief."""
    output = JobOutput(spark, output_dir)
    campaigns = read_table(spark, data_dir, "campaigns")
    members = audiences.match_campaign_briefs(
        _segment_with_interests(read_table(spark, data_dir, "customer_snapshot")),
        campaigns,
    )
    # A null id writes no CSV line, but ensures that a campaign with no matches still gets a file with a header.
    id_lists = members.selectExpr("campaign_id", "customer_id AS master_id").union(
        campaigns.selectExpr("campaign_id", "NULL")
    )
    run_concurrently(
        spark,
        lambda: output.csv(
            "campaign_lists", id_lists.hint("rebalance", "campaign_id"), "campaign_id"
        ),
        lambda: output.csv(
            "campaign_sizes", audiences.campaign_sizes(members, campaigns)
        ),
    )
    return members


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each campaign's audience ordered after the snapshot, compared with all other customers."""
    snapshot, updates, campaigns = (
        read_table(spark, data_dir, name)
        for name in ("customer_snapshot", "snapshot_updates", "campaigns")
    )
    return audiences.measure_response(
        _segment_with_interests(snapshot), updates, campaigns
    )


def audience_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the customers added to and removed from each predefined audience after applying snapshot updates."""
    output = JobOutput(spark, output_dir)
    snapshot = read_table(spark, data_dir, "customer_snapshot")
    before, after = run_concurrently(
        spark,
        lambda: _segment_with_interests(snapshot),
        lambda: _segment_with_interests(
            apply_snapshot_updates(
                snapshot, read_table(spark, data_dir, "snapshot_updates")
            )
        ),
    )
    changes = materialize(audiences.membership_changes(before, after))

    def export_changes(audience: str, change_type: str) -> None:
        changed_members = changes.filter(
            (F.col("audience") == audience) & (F.col("change_type") == change_type)
        )
        output.ids(f"{audience}_{change_type}", changed_members, "master_id")

    run_concurrently(
        spark,
        *[
            partial(export_changes, name, change_type)
            for name in AUDIENCES
            for change_type in ("added", "removed")
        ],
    )
    return changes


def campaign_files_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest exported customer CSV files and publish a segment table and the predefined audiences' id lists.

    The table and the lists are published atomically as one version of ``campaign_files``, so they stay
    consistent even if a run is interrupted.
    """
    output = JobOutput(spark, output_dir)
    segmented = audiences.flag_audiences(
        _segment_with_interests(snapshot_csv_ingest(spark, data_dir, output.folder))
    )
    customers = segmented.select("customer_id", "rfm_score", "segment", *AUDIENCES)
    exports = {
        name: customers.filter(name).selectExpr("customer_id AS master_id")
        for name in AUDIENCES
    }
    exports["segments"] = customers
    with output.versions("campaign_files").publish() as version:
        run_concurrently(
            spark,
            *[
                partial(write_csv, df, f"{version}/{name}")
                for name, df in exports.items()
            ],
        )
    return customers

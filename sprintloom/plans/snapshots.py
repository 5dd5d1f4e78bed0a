"""Block snapshot queries: cleaning, daily hours exports and summaries of booked hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    try_divide,
    when,
)

from sprintloom.functions.numbers import (
    finite_or_null,
    is_not_zero,
    is_positive,
    sum_or_zero,
)
from sprintloom.jobs.snapshot_hours import (
    audit_rejects,
    export_daily_hours,
    store_daily_hours,
)
from sprintloom.operators.intervals import spread_over_days
from sprintloom.operators.joins import equi_join
from sprintloom.operators.snapshots import (
    SNAPSHOT_SPAN,
    filter_valid_snapshots,
    with_sprint_number,
)
from sprintloom.operators.versions import get_latest_versions
from sprintloom.plans.inputs import read_valid_snapshots
from sprintloom.session import resolve_output_dir, repartition_if_small
from sprintloom.sources.deliveries import read_source_files
from sprintloom.sources.layouts import DEFAULT_FILE_SETTINGS, FileSettings
from sprintloom.sources.tables import create_literal_df, read_table

# Name, exclusive lower bound and inclusive upper bound, in hours.
SIZE_BANDS = (
    ("tiny", 0.0, 1.0),
    ("small", 1.0, 4.0),
    ("medium", 4.0, 16.0),
    ("large", 16.0, 40.0),
    ("over_a_week", 40.0, None),
)


def snapshot_hours_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Read the snapshot and sprint CSV files and export hours per block and calendar day as CSV."""
    snapshots, sprints = (
        read_source_files(spark, data_dir, "csv_files", kind)
        for kind in ("snapshots", "sprints")
    )
    return export_daily_hours(
        snapshots, sprints, resolve_output_dir(spark, output), files
    )


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep snapshots with dates and positive hours, and parse the sprint number from each name."""
    return with_sprint_number(read_valid_snapshots(spark, data_dir)).drop(
        "sub_items", "exported_at"
    )


def snapshot_daily_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the table of hours per block and calendar day, enriched with sprint details."""
    snapshots = read_table(spark, data_dir, "block_snapshots")
    sprints = read_table(spark, data_dir, "sprints")
    return store_daily_hours(snapshots, sprints, resolve_output_dir(spark, output))


def snapshot_reject_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the rows and hours rejected from the daily table per engagement, and quarantine those rows."""
    snapshots = read_table(spark, data_dir, "block_snapshots")
    sprints = read_table(spark, data_dir, "sprints")
    return audit_rejects(snapshots, sprints, resolve_output_dir(spark, output))


def repeated_export_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate and superseded block exports inflate each engagement's booked hours.

    The daily hours count every snapshot row. This compares that total with one deduplicated to each block's latest export.
    """
    snapshots = read_table(spark, data_dir, "block_snapshots")
    latest = get_latest_versions(snapshots, "bbid", "exported_at").withColumn(
        "is_latest", lit(True)
    )
    combined = filter_valid_snapshots(
        snapshots.withColumn("is_latest", lit(False)).unionByName(latest)
    )
    is_latest = col("is_latest")
    hours = col("person_hours")
    engagement_totals = combined.groupBy("engagement_id").agg(
        count_if(~is_latest).alias("n_rows"),
        count_if(is_latest).alias("n_latest"),
        sum_or_zero(when(~is_latest, hours)).alias("booked_hours"),
        sum_or_zero(when(is_latest, hours)).alias("latest_hours"),
    )
    return engagement_totals.withColumn(
        "inflation", try_divide("booked_hours", "latest_hours")
    )


def spread_signed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread raw hours across each snapshot's date range, preserving negative corrections and unknown hours."""
    snapshots = read_table(spark, data_dir, "block_snapshots").filter(
        is_not_zero(col("person_hours"))
    )
    snapshots = snapshots.withColumns(
        {
            "person_hours": finite_or_null(col("person_hours")),
            "n_days": SNAPSHOT_SPAN.n_days,
        }
    )
    daily_hours = spread_over_days(
        repartition_if_small(snapshots), SNAPSHOT_SPAN, "person_hours", "daily_hours"
    )
    return daily_hours.select(
        "bbid", "exported_at", "work_date", "n_days", "daily_hours"
    )


def block_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each block type with its earliest start date, latest end date and distinct block count."""
    by_block_type = read_table(spark, data_dir, "block_snapshots").groupBy(
        "bb_ref_category", "bb_ref_name"
    )
    return by_block_type.agg(
        F.min(SNAPSHOT_SPAN.start).alias("first_start"),
        F.max(SNAPSHOT_SPAN.end).alias("last_end"),
        count_distinct("bbid").alias("n_blocks"),
    )


def snapshot_feature_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile snapshots and features with a full outer join on block ID, keeping unmatched rows from both sides."""
    snapshots = read_table(spark, data_dir, "block_snapshots").select(
        col("bbid").alias("block_id"),
        "snapshot_id",
        finite_or_null(col("person_hours")).alias("person_hours"),
        "exported_at",
    )
    features = read_table(spark, data_dir, "app_features").select(
        col("pk_id").alias("block_id"),
        "sprint_id",
        finite_or_null(col("business_value")).alias("business_value"),
        "exported_at",
    )
    return equi_join(snapshots, features, ["block_id"], "full")


def hours_by_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and sum their hours per size band, including empty bands."""
    hours = col("person_hours")
    band = coalesce(
        *(
            when(hours > lower_bound, name)
            for name, lower_bound, _ in reversed(SIZE_BANDS)
        )
    )
    bookings = read_table(spark, data_dir, "block_snapshots").filter(is_positive(hours))
    totals = bookings.groupBy(band.alias("band")).agg(
        count("*").alias("n_rows"), F.sum(hours).alias("total_hours")
    )
    bands = create_literal_df(
        spark, SIZE_BANDS, "band string, above_hours double, up_to_hours double"
    )
    return bands.join(totals, "band", "left").fillna(0, ["n_rows", "total_hours"])


def sprint_number_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's share of hours per sprint number, as parsed from the snapshot name."""
    snapshots = with_sprint_number(
        read_valid_snapshots(spark, data_dir).filter(col("bb_ref_category").isNotNull())
    )
    snapshots = snapshots.withColumn(
        "sprint_number", when(col("snapshot_num") < 2.0**63, floor("snapshot_num"))
    )
    totals = snapshots.groupBy("sprint_number", "bb_ref_category").agg(
        F.sum(when(col("sprint_number").isNotNull(), col("person_hours"))).alias(
            "total_hours"
        ),
        count_distinct("engagement_id").alias("n_engagements"),
    )
    share = col("total_hours") / F.sum("total_hours").over(
        Window.partitionBy("sprint_number")
    )
    # Filter on the aggregate: a predicate on sprint_number would be pushed down to the scan and parse every name twice.
    return totals.filter(col("total_hours").isNotNull()).select(
        "sprint_number",
        "bb_ref_category",
        "total_hours",
        share.alias("hours_share"),
        "n_engagements",
    )

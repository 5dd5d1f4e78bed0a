"""Sprint queries: budgets, planned points, health and the requests submitted during each sprint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sprintloom.functions.numbers import ASCII_WHITESPACE, is_positive, to_number
from sprintloom.operators.groups import with_group_concat, with_group_share
from sprintloom.operators.intervals import Span, spread_over_day_steps
from sprintloom.operators.joins import interval_join
from sprintloom.sources.tables import read_table

SPRINT_SPAN = Span("opened_at", "closed_at")


def spread_sprint_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread each sprint's budget over 24-hour steps starting at `opened_at`."""
    budgeted_sprints = read_table(spark, data_dir, "sprints").filter(
        is_positive(col("budget_hours"))
    )
    daily_budgets = spread_over_day_steps(
        budgeted_sprints, SPRINT_SPAN, "budget_hours", "daily_budget"
    )
    return daily_budgets.select("pkid", "step_at", "n_days", "daily_budget")


def planned_points_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually entered planned points, and add the engagement total and each sprint's share of it."""
    points = to_number(col("planned_points"), padding=ASCII_WHITESPACE)
    sprints = read_table(spark, data_dir, "sprints").select(
        "pkid", "engagement_id", points.alias("points")
    )
    return with_group_share(
        sprints, ["engagement_id"], "points", "engagement_points", "points_share"
    )


def engagement_health_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to each sprint its engagement's health codes, concatenated chronologically with undated sprints last."""
    sprints = read_table(spark, data_dir, "sprints")
    sort_order = [col("opened_at").isNull().alias("undated"), "opened_at", "pkid"]
    health_history = with_group_concat(
        sprints, ["engagement_id"], "health", sort_order, "health_trail"
    )
    return health_history.select("pkid", "engagement_id", "health", "health_trail")


def requests_in_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the sprints in its engagement that were open when it was submitted."""
    requests = read_table(spark, data_dir, "feature_requests").select(
        "bbid", "engagement_id", "submitted_at"
    )
    sprints = read_table(spark, data_dir, "sprints").select(
        "pkid", "engagement_id", *SPRINT_SPAN
    )
    matches = interval_join(
        requests, sprints, ["engagement_id"], "submitted_at", *SPRINT_SPAN
    )
    return matches.select("bbid", "pkid", "engagement_id", "submitted_at", *SPRINT_SPAN)

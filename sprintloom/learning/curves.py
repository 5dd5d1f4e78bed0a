"""Precision-recall and ROC metrics at each probability threshold. Class 1 is the positive class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, floor, try_divide

from sprintloom.session import checkpoint_to_parquet

# Cumulative counts are computed per probability bucket, so only the bucket totals go through a single task.
_NUM_BUCKETS = 4096


def compute_threshold_curve(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics per distinct `probability` in [0, 1], using rows whose `label` is 0 or 1.

    `tp` and `fp` count the true and false positives at or above that threshold, and determine `precision`,
    `recall` and `false_positive_rate`. `ranking_auc` is the fraction of positive-negative pairs in which
    the positive has the higher probability, with ties counting half. Ratios with a zero denominator are null.
    """
    label = col("label")
    probability = col("probability")
    valid_rows = predictions.filter(label.isin(0, 1) & probability.between(0, 1))
    label_counts = count_if(label == 1).alias("hits"), count_if(label == 0).alias(
        "alarms"
    )
    threshold_counts = checkpoint_to_parquet(
        valid_rows.groupBy("probability").agg(*label_counts)
    ).withColumn("band", floor(probability * _NUM_BUCKETS))

    n_pos, n_neg = col("hits"), col("alarms")
    bucket_window = Window.partitionBy("band").orderBy(desc("probability"))
    cumulative_counts = threshold_counts.withColumns(
        {"tp": F.sum(n_pos).over(bucket_window), "fp": F.sum(n_neg).over(bucket_window)}
    )
    tp = col("tp") + col("hits_above")
    fp = col("fp") + col("alarms_above")
    return cumulative_counts.join(
        broadcast(_compute_bucket_totals(cumulative_counts)), "band"
    ).select(
        "probability",
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        try_divide(tp, "positives").alias("recall"),
        try_divide(fp, "negatives").alias("false_positive_rate"),
        try_divide(
            "won_pairs", col("positives").cast("double") * col("negatives")
        ).alias("ranking_auc"),
    )


def _compute_bucket_totals(cumulative_counts: DataFrame) -> DataFrame:
    """Return, for each bucket, the label counts of all higher buckets and the totals across all buckets."""
    n_pos, n_neg = col("hits"), col("alarms")
    concordant_in_bucket = F.sum(n_neg * (col("tp") - n_pos / 2)).alias("won_inside")
    buckets = cumulative_counts.groupBy("band").agg(
        F.sum(n_pos).alias("hits"), F.sum(n_neg).alias("alarms"), concordant_in_bucket
    )
    desc_window = Window.orderBy(desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        "hits_above": F.sum(n_pos).over(desc_window) - n_pos,
        "alarms_above": F.sum(n_neg).over(desc_window) - n_neg,
    }
    return buckets.withColumns(offsets).select(
        "band",
        *offsets,
        F.sum(n_pos).over(full_window).alias("positives"),
        F.sum(n_neg).over(full_window).alias("negatives"),
        F.sum(col("won_inside") + n_neg.cast("double") * col("hits_above"))
        .over(full_window)
        .alias("won_pairs"),
    )

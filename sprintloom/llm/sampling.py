"""Size-limited, seeded sampling for model training. Results are independent of the input partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

MAX_CLASSES = 1000


def bounded_sample(
    df: DataFrame, fraction: Column | float, max_rows: int, seed: int
) -> DataFrame:
    """Sample approximately `fraction` of the distinct rows in pseudorandom order, capped at `max_rows`."""
    sample_key = pmod(xxhash64(lit(seed), *df.columns), lit(2**53)) / 2**53 / fraction
    return (
        df.withColumn("draw", sample_key)
        .filter("draw < 1")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )


def balanced_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` rows, balanced across `label` values as far as the class sizes allow."""
    class_counts = (
        df.groupBy("label")
        .count()
        .orderBy("count", "label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} different labels.")
    label_fractions, remaining_rows = [], max_rows
    for index, (label, count) in enumerate(class_counts):
        quota = remaining_rows / (len(class_counts) - index)
        label_fractions += [lit(label), lit(quota / count)]
        remaining_rows -= min(quota, count)
    return bounded_sample(
        df,
        create_map(*label_fractions)[col("label")] if label_fractions else 1.0,
        max_rows,
        seed,
    )

"""Remove boilerplate lines based on how many distinct sites contain them, using only DataFrame functions.

Each task pre-aggregates a line's occurrences into a HyperLogLog sketch of sites, so even a line that
appears on every page shuffles only one sketch per task. Lines whose merged estimate is far from the
threshold are classified by the estimate alone; borderline lines get an exact distinct count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from sprintloom.functions.names import named
from sprintloom.llm.frames import (
    document_key,
    split_by_bloom_filter,
    unpack_row,
    pack_row,
)
from sprintloom.session import checkpoint_to_parquet

# An estimate is trusted only if it is at least this many standard errors away from the threshold.
_ERROR_MARGIN_SIGMAS = 6


def remove_cross_site_lines(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's `carry` columns (all by default) plus `clean_text`, `n_lines` and `n_lines_removed`.

    A line is removed if it appears on at least `min_sites` distinct sites. Text is split on line feeds,
    and lines are compared after trimming whitespace. All other lines, including blank ones, are kept
    unchanged and in order. A null text stays null and has zero lines. Null sites do not count towards
    the threshold, but their documents are still cleaned. Each input row produces exactly one output
    row, even if it is a duplicate or has a null id. An empty input returns no rows.
    """
    doc_lines_df = docs_df.select(
        pack_row(docs_df, carry),
        document_key(id_column, text_column).alias("document"),
        named(site_column).cast("string").alias("site"),
        split(named(text_column), "\n").alias("lines"),
    )
    trimmed_line = btrim("content", lit("\t\v\f\r "))
    occurrences_df = checkpoint_to_parquet(
        doc_lines_df.select(
            "document", "site", posexplode("lines").alias("position", "content")
        )
        .filter(trimmed_line != "")
        .select("document", "site", "position", unhex(md5(trimmed_line)).alias("line"))
    )
    boilerplate_df = checkpoint_to_parquet(
        find_cross_site_lines(occurrences_df, min_sites, sketch_bits)
    )
    matched_df = split_by_bloom_filter(occurrences_df, boilerplate_df, "line")[0].join(
        boilerplate_df, "line", "left_semi"
    )
    removals_df = checkpoint_to_parquet(
        matched_df.groupBy("document").agg(collect_set("position").alias("positions"))
    )

    candidates_df, unaffected_df = split_by_bloom_filter(
        doc_lines_df, removals_df, "document"
    )
    annotated_df = candidates_df.join(removals_df, "document", "left").unionByName(
        unaffected_df, allowMissingColumns=True
    )
    return unpack_row(
        annotated_df,
        clean_text=array_join(_remove_lines_at(col("lines"), col("positions")), "\n"),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_lines_removed=coalesce(array_size("positions"), lit(0)).cast("long"),
    )


def find_cross_site_lines(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the `line` values that occur with at least `min_sites` distinct `site` values."""
    with_site_df = occurrences_df.filter(col("site").isNotNull())
    # Hash the site first because the HLL sketch ignores empty strings.
    approx_site_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("site"), sketch_bits)
    )
    error_margin = 1 + min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(
        2**sketch_bits
    )
    estimates_df = checkpoint_to_parquet(
        with_site_df.groupBy("line")
        .agg(approx_site_count.alias("sites"))
        .filter(col("sites") >= min_sites - error_margin)
    )

    exceeds_upper_bound = col("sites") > min_sites + error_margin
    borderline_df = estimates_df.filter(~exceeds_upper_bound)
    line_sites_df = (
        split_by_bloom_filter(with_site_df, borderline_df, "line")[0]
        .select("line", "site")
        .distinct()
    )
    exact_counts_df = (
        line_sites_df.join(borderline_df, "line", "left_semi")
        .groupBy("line")
        .agg(count("*").alias("sites"))
    )
    return (
        estimates_df.filter(exceeds_upper_bound)
        .union(exact_counts_df.filter(col("sites") >= min_sites))
        .select("line")
    )


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    remaining_positions = array_except(
        sequence(lit(0), array_size(lines) - 1), positions
    )
    return when(positions.isNull(), lines).otherwise(
        transform(remaining_positions, lambda position: get(lines, position))
    )

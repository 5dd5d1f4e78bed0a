"""Near-duplicate clustering with MinHash LSH, candidate verification and connected components.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. The smallest node in an LSH bucket is its hub. Buckets that share a hub form a neighbourhood, so every
   candidate pair shares a neighbourhood, and a text is shuffled once per hub instead of once per band.
3. Each neighbourhood is partitioned into blocks of bounded size. A block is verified in one task
   together with the hub, and emits at most one edge per text.
4. If a multi-block neighbourhood still spans several components, its blocks are compared pairwise,
   except for pairs within its largest component. Candidates are never capped or skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sprintloom.llm.components import connected_components
from sprintloom.llm.frames import (
    make_batch_udf,
    document_key,
    map_batches,
    aggregate_by_key,
    split_by_bloom_filter,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from sprintloom.llm.minhash import SKETCH_TYPE, MinHash

TEXTS_PER_BLOCK = 512

# Longer texts occupy several slots in a block, which also bounds the block's size in bytes.
_SHINGLES_PER_SLOT = 1024


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Assign each row to a near-duplicate component.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component), `component_size`
    and `kept` (whether the row's id equals `component_id`). Other columns are dropped.

    Texts are compared in full, regardless of length. Null texts and texts without words never match.
    Duplicate rows are all counted and get the same result, and null ids sort last. Empty input
    returns no rows.
    """
    clusters = cluster_similar_texts(
        _to_keyed_texts(docs, id_column, text_column), minhash or MinHash(), block_texts
    )
    return clusters.select(
        col("unit.id").alias("doc_id"),
        "n_shingles",
        col("leader.id").alias("component_id"),
        col("unit.id").eqNullSafe(col("leader.id")).alias("kept"),
        col("class_size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `mark_near_duplicates` component: the one with the smallest id, with all its columns."""
    keyed_docs = _to_keyed_texts(docs, id_column, text_column)
    clusters = cluster_similar_texts(keyed_docs, minhash or MinHash()).filter(
        "class_size > 1 OR n_shingles = 0"
    )
    keep_flags = materialize(
        clusters.select(
            "unit", (col("unit") == col("leader")).alias("stays")
        ).distinct()
    )
    candidate_docs, unique_docs = split_by_bloom_filter(
        keyed_docs.drop("text"), keep_flags, "unit"
    )
    deduplicated = candidate_docs.join(
        keep_flags.filter("NOT stays"), "unit", "left_anti"
    ).dropDuplicates(["unit"])
    return unpack_row(deduplicated.unionByName(unique_docs))


def cluster_similar_texts(
    texts: DataFrame, minhash: MinHash, block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Cluster `(unit, text)` rows by similarity.

    Returns `unit`, `n_shingles`, `leader` (the smallest `unit` in the cluster) and `class_size` for each row.
    `unit` can be any sortable key, provided that rows with the same key have the same text.
    """
    sketch = make_batch_udf(minhash.sketch, SKETCH_TYPE)("text")
    sketches = materialize(
        texts.select("unit", sketch.alias("sketch")).select("unit", "sketch.*")
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    shingle_sets = by_digest.agg(
        F.min("unit").alias("unit"),
        first("bands").alias("bands"),
        count("*").alias("n_rows"),
    )
    # Materialize so that the generated node ids stay stable.
    nodes = materialize(shingle_sets.withColumn("node", monotonically_increasing_id()))

    neighborhoods = materialize(_build_neighborhoods(nodes, block_texts))
    candidate_nodes = materialize(
        nodes.join(neighborhoods.select("node").distinct(), "node").select(
            "node", "unit"
        )
    )
    candidate_texts = split_by_bloom_filter(
        texts.select("unit", "text"), candidate_nodes, "unit"
    )[0].dropDuplicates(["unit"])
    node_texts = materialize(
        candidate_texts.join(candidate_nodes, "unit").select("node", "text")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        partitioned = tiles.join(node_texts, "node").repartition("hub", "left", "right")
        sorted_tiles = partitioned.sortWithinPartitions("hub", "left", "right", "node")
        return map_batches(
            sorted_tiles, minhash.link_tiles, "left bigint, right bigint"
        )

    # Unlike paired blocks, single blocks are not replicated across tiles, so they can be smaller to reduce skew.
    with_block_counts = neighborhoods.join(
        aggregate_by_key(
            neighborhoods,
            "hub",
            blocks=ceil(F.sum("places") / max(block_texts // 4, 2)),
        ),
        "hub",
    )
    components = connected_components(
        find_edges(_build_single_block_tiles(with_block_counts))
    )
    multi_block = with_block_counts.filter("blocks > 1").join(
        components, "node", "left"
    )
    tiles = materialize(
        _build_block_pair_tiles(
            multi_block.withColumn("part", coalesce("component", "node")), block_texts
        )
    )
    if not tiles.isEmpty():
        components = connected_components(find_edges(tiles).union(components))

    duplicate_nodes = nodes.join(components, "node", "left").filter(
        "component IS NOT NULL OR n_rows > 1"
    )
    labeled = duplicate_nodes.select(
        "digest", "unit", "n_rows", coalesce("component", "node").alias("part")
    )
    clusters = labeled.join(
        aggregate_by_key(
            labeled, "part", leader=F.min("unit"), class_size=F.sum("n_rows")
        ),
        "part",
    )
    return sketches.join(
        clusters.select("digest", "leader", "class_size"), "digest", "left"
    ).select(
        "unit",
        "n_shingles",
        coalesce("leader", "unit").alias("leader"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def _to_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_key = document_key(id_column, text_column)
    return docs.select(
        doc_key.alias("unit"), text_or_empty(text_column).alias("text"), pack_row(docs)
    )


def _build_neighborhoods(nodes: DataFrame, block_texts: int) -> DataFrame:
    """Return the distinct `(hub, node, places)` rows of all LSH buckets with more than one node."""
    num_slots = least(ceil(col("n_shingles") / _SHINGLES_PER_SLOT), lit(block_texts))
    bucket_entries = nodes.select(
        "node", num_slots.alias("places"), explode("bands").alias("bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    hubs = materialize(buckets.filter("size > 1").select("bucket", "hub"))
    return (
        split_by_bloom_filter(bucket_entries, hubs, "bucket")[0]
        .join(hubs, "bucket")
        .select("hub", "node", "places")
        .distinct()
    )


def _build_single_block_tiles(neighborhoods: DataFrame) -> DataFrame:
    """Build one tile per block of each neighbourhood, replicating the hub to every block."""
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("node") == col("hub"), all_block_ids).otherwise(
        array(_assign_block("blocks"))
    )
    assignments = neighborhoods.select(
        "hub", "node", col("node").alias("part"), explode(block_ids).alias("block")
    )
    return assignments.withColumns({"left": col("block"), "right": col("block")})


def _build_block_pair_tiles(neighborhoods: DataFrame, block_texts: int) -> DataFrame:
    """Build tiles that cover every node pair in a neighbourhood, except pairs within its largest component."""
    component_sizes = neighborhoods.groupBy("hub", "part").agg(
        F.sum("places").alias("places")
    )
    block_layout = aggregate_by_key(
        component_sizes,
        "hub",
        main_part=F.max(struct("places", "part"))["part"],
        main_blocks=ceil(F.max("places") / block_texts),
        other_blocks=ceil((F.sum("places") - F.max("places")) / block_texts),
    )
    in_largest = col("part") == col("main_part")
    other_blocks = col("other_blocks")
    block_id = when(in_largest, other_blocks + _assign_block("main_blocks")).otherwise(
        _assign_block("other_blocks")
    )
    partner_ids = sequence(
        lit(0),
        when(in_largest, other_blocks).otherwise(other_blocks + col("main_blocks")) - 1,
    )
    block_pairs = neighborhoods.join(
        block_layout.filter(other_blocks > 0), "hub"
    ).select(
        "hub",
        "node",
        "part",
        block_id.alias("block"),
        explode(partner_ids).alias("partner"),
    )
    return block_pairs.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )


def _assign_block(num_blocks_column: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(num_blocks_column))

import pyarrow as pa
import pytest

from sprintloom.llm.batches import CHUNK_BYTES
from sprintloom.llm.frames import make_batch_udf, map_batches, split_by_bloom_filter
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("slots", "most_passing"), [(2**20, 510), (1, 5_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, slots, most_passing
):
    monkeypatch.setattr("sprintloom.llm.frames.SCREEN_SLOTS", slots)
    rows = spark.range(5_000).selectExpr("nullif(id, 0) AS key")
    members = rows.filter("key IS NULL OR key % 10 = 0")
    candidates, non_matches = split_by_bloom_filter(rows, members, "key")
    assert (
        set(collect_sorted_rows(members)) <= set(collect_sorted_rows(candidates))
        and candidates.count() <= most_passing
    )
    assert collect_sorted_rows(candidates.union(non_matches)) == collect_sorted_rows(
        rows
    )


def test_batch_size_in_bytes_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.array([batch.nbytes] * len(batch)) for batch in batches)

    def get_batch_sizes_as_records(batches):
        return (pa.record_batch({"bytes": sizes}) for sizes in get_batch_sizes(batches))

    texts = spark.range(200, numPartitions=1).selectExpr(
        "concat(id, repeat('x', 100000)) AS text"
    )
    udf_result = texts.select(make_batch_udf(get_batch_sizes, "bigint")("text"))
    for result in (
        udf_result,
        map_batches(texts, get_batch_sizes_as_records, "bytes bigint"),
    ):
        sizes = [row[0] for row in result.collect()]
        assert len(sizes) == 200 and max(sizes) < 1.1 * CHUNK_BYTES

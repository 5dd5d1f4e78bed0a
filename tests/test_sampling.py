import math

import pytest
from sprintloom.plans.features import holdout_split
from tests.support import run_sql_definition, collect_sorted_rows


def test_holdout_split_is_unbiased_across_labels_and_id_ranges(spark, small_dir):
    documents = run_sql_definition(small_dir, "labeled_corpus").to_pylist()
    split = collect_sorted_rows(holdout_split(spark, small_dir))
    assert [row[:2] for row in split] == sorted(
        (d["bbid"], d["label"]) for d in documents if d["label"] is not None
    )
    assert sum(subset == "test" for *_, subset in split) == math.ceil(len(split) / 5)
    midpoint = len(split) // 2
    for group in (
        split[:midpoint],
        split[midpoint:],
        *([row for row in split if row[1] == label] for label in (0, 1)),
    ):
        assert sum(subset == "test" for *_, subset in group) / len(
            group
        ) == pytest.approx(0.2, abs=0.08)

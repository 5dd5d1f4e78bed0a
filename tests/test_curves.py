import random

import pyarrow.parquet as pq
import pytest

from sprintloom.learning.curves import compute_threshold_curve
from sprintloom.sources.tables import create_literal_df


def reference_curve(scored):
    """Map each threshold to its expected TP, FP, precision, recall, FPR and ROC AUC, computed by brute force."""
    positives, negatives = (
        [score for label, score in scored if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )

    def compute_metrics(threshold):
        tp, fp = (
            sum(score >= threshold for score in scores)
            for scores in (positives, negatives)
        )
        ratios = (
            (tp, tp + fp),
            (tp, len(positives)),
            (fp, len(negatives)),
            (u_statistic, len(positives) * len(negatives)),
        )
        return pytest.approx(
            (tp, fp, *(num / denom if denom else None for num, denom in ratios))
        )

    return {
        threshold: compute_metrics(threshold) for threshold in {*positives, *negatives}
    }


def make_tied_and_close_scores():
    rng = random.Random(0)
    scores = [
        0.0,
        1.0,
        *(0.5 + step * 1e-6 for step in range(9)),
        *(rng.random() for _ in range(30)),
    ]
    return [(rng.choice([0, 0, 1, 2, None]), rng.choice(scores)) for _ in range(400)]


@pytest.mark.parametrize(
    "scored", [make_tied_and_close_scores(), [(0, 0.2), (0, 0.2), (0, 0.7)], []]
)
def test_threshold_curve_matches_reference(spark, scored):
    curve = compute_threshold_curve(
        create_literal_df(spark, scored, "label int, probability double")
    ).collect()
    expected = reference_curve(scored)
    assert (
        len(curve) == len(expected) and {row[0]: row[1:] for row in curve} == expected
    )

import json
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from copydesk.operators import metrics, roc
from copydesk.plans.export import DOCUMENT_FIELDS, export_documents
from copydesk.queries import quality, serving
from copydesk.sources.tables import read_table
from tests.support import assert_rows_equal, at, create_input_df

SCORES_SCHEMA = "key string, score double, positive boolean"


def compute_pairwise_auc(labeled_scores):
    positives = np.array(
        [score for score, is_positive in labeled_scores if is_positive]
    )
    negatives = np.array(
        [score for score, is_positive in labeled_scores if not is_positive]
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_overall_metrics_match_mllib(spark):
    rng = random.Random(2)
    pairs = [(float(rng.randrange(6)), float(rng.randrange(2, 9))) for _ in range(300)]
    predictions_df = spark.createDataFrame(pairs, "label double, prediction double")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions_df)
        for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    ]
    assert_rows_equal(
        metrics.overall(predictions_df).drop("n_scored", "n_correct"), [tuple(expected)]
    )


def test_accuracy_seen_counts_unscored_messages_as_incorrect(spark):
    entries = [
        (-5, 1, None),
        (1, 1, 1),
        (2, None, None),
        (2**62, 1, 2),
        (2**62 + 1, 2, 2),
    ]
    log_df = spark.createDataFrame(
        entries[::-1], "entry_id long, label long, prediction long"
    )
    running_accuracy = (
        metrics.compute_running_accuracy(log_df, "entry_id")
        .orderBy("entry_id")
        .collect()
    )
    assert [row.accuracy_seen for row in running_accuracy] == [
        0,
        1 / 2,
        1 / 3,
        1 / 4,
        2 / 5,
    ]
    assert [row.accuracy_scored for row in running_accuracy] == [
        None,
        1,
        1,
        1 / 2,
        2 / 3,
    ]


def test_confidence_ignores_invalid_probabilities(spark):
    probability_arrays = [[1.0], [0.35, float("nan"), 7.0, None], [-1.0], [], None]
    rows = [
        dict(label=1, prediction=1, probability=array) for array in probability_arrays
    ]
    calibration_df = metrics.compute_calibration(
        create_input_df(spark, "prediction_log", rows)
    )
    assert_rows_equal(calibration_df, [(3, 1, 1, 1.0, 0.35), (9, 1, 1, 1.0, 1.0)])


def test_exact_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rng = random.Random(3)
    labeled_scores = [
        (rng.randrange(-9, 9) / 7, rng.random() < 0.3) for _ in range(400)
    ]
    labeled_scores += [(-0.0, True)]
    rows = [("mixed", *row) for row in labeled_scores] + [("only positive", 0.5, True)]
    auc_df = roc.exact_auc(spark.createDataFrame(rows, SCORES_SCHEMA), "key").select(
        "key", "auc"
    )
    assert_rows_equal(
        auc_df,
        [
            ("mixed", float(compute_pairwise_auc(labeled_scores))),
            ("only positive", None),
        ],
    )


def test_approximate_auc_is_within_tolerance_for_clustered_and_extreme_scores(spark):
    rng = random.Random(4)
    labeled_scores = [
        (rng.random() + 0.4 * label, bool(label)) for label in [0, 1] * 200
    ]
    transforms = {
        "spread": lambda x: x / 1.4,
        "crowded": lambda x: 0.3 + x * 1e-9,
        "tiny": lambda x: x * 1e-200,
        "outside": lambda x: 100 * x - 50,
    }
    rows = [
        (key, transform(x), label)
        for key, transform in transforms.items()
        for x, label in labeled_scores
    ]
    auc_rows = roc.approximate_auc(
        spark.createDataFrame(rows, SCORES_SCHEMA), "key"
    ).collect()
    assert {row.key: row.auc for row in auc_rows} == pytest.approx(
        dict.fromkeys(transforms, compute_pairwise_auc(labeled_scores)), abs=0.01
    )


def test_per_class_auc_approximates_pairwise_auc(spark, data_dir):
    one_vs_rest_scores = defaultdict(list)
    for entry in (
        read_table(spark, data_dir, "prediction_log").dropna(subset=["label"]).collect()
    ):
        for label, score in enumerate(entry.probability or []):
            if score is not None and not np.isnan(score):
                one_vs_rest_scores[entry.model_name, label].append(
                    (score, label == entry.label)
                )
    expected = {
        key: compute_pairwise_auc(labeled_scores)
        for key, labeled_scores in one_vs_rest_scores.items()
        if len({is_positive for _, is_positive in labeled_scores}) == 2
    }
    auc_rows = quality.approx_class_auc(spark, data_dir).collect()
    assert {row[:2]: row.auc for row in auc_rows} == pytest.approx(expected, abs=0.01)
    assert all(
        row.n_positive + row.n_negative == len(one_vs_rest_scores[row[:2]])
        for row in auc_rows
    )


def assert_documents_match_log(log_df, exported_df):
    entries_by_id = {entry["entry_id"]: entry for entry in log_df.toArrow().to_pylist()}
    rows = exported_df.collect()
    scored_ids = [
        entry_id
        for entry_id, entry in entries_by_id.items()
        if entry["prediction"] is not None
    ]
    assert sorted(row.entry_id for row in rows) == sorted(scored_ids)
    for row in rows:
        entry, document = entries_by_id[row.entry_id], json.loads(row.document)
        if "event_ts" in document:
            document["event_ts"] = datetime.fromisoformat(document["event_ts"])
        if entry["probability"]:
            entry["probability"] = [
                p if p == p else "NaN" for p in entry["probability"]
            ]
        assert (
            document.pop("score")
            == row.score
            == (entry["label"] == entry["prediction"])
        )
        assert document == {
            name: entry[name] for name in DOCUMENT_FIELDS if entry[name] is not None
        }


def test_document_export_is_lossless(spark, data_dir, tmp_path):
    edge_cases = [
        dict(
            entry_id=2**62 + 1, prediction=1, event_ts=at("2019-01-01T00:00:00.000001")
        ),
        dict(
            entry_id=2,
            label=0,
            prediction=0,
            cleaned_text='"\n\r🙂',
            probability=[1e-300, None],
        ),
        dict(entry_id=3, label=1),
    ]
    log_df = create_input_df(spark, "prediction_log", edge_cases)
    assert_documents_match_log(
        log_df, export_documents(log_df, str(tmp_path / "documents"))
    )
    assert_documents_match_log(
        read_table(spark, data_dir, "prediction_log"),
        serving.prediction_documents(spark, data_dir),
    )

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, date_add, lit

from copydesk.models import descent, tuning
from copydesk.models.backtest import weekly_backtest
from copydesk.models.bundle import ModelBundle
from copydesk.models.byte_language import fit_detector, predict_language
from copydesk.models.examples import Examples, NoExamplesError
from copydesk.models.experiments import compare_metrics
from copydesk.models.forest import Forest
from copydesk.models.linear import LinearModel, load_model
from copydesk.models.logistic import ConvergedLogistic, Logistic
from copydesk.models.naive_bayes import NaiveBayes
from copydesk.models.svm import Svm
from copydesk.operators.features import with_vectors
from copydesk.operators.sizing import TooLargeError
from copydesk.sinks.scratch import stage
from copydesk.sources.tables import read_table
from tests.support import assert_rows_equal

NUM_FEATURES = 60
SCHEMA = "id int, label bigint, terms array<string>"
TRAINERS = [
    Logistic(NUM_FEATURES),
    ConvergedLogistic(NUM_FEATURES),
    NaiveBayes(NUM_FEATURES),
    NaiveBayes(NUM_FEATURES, use_idf=True),
    Forest(NUM_FEATURES, trees=10),
    Svm(NUM_FEATURES),
    Svm(NUM_FEATURES, use_idf=True),
]


@pytest.fixture(scope="module")
def rows(spark):
    """Return examples with non-contiguous labels, a single-row class, and empty and long texts."""
    rng = random.Random(5)

    def generate_document(label, length):
        topic_terms = [f"topic{label}x{n}" for n in range(4)]
        return rng.choices(
            topic_terms * 3 + [f"common{n}" for n in range(20)], k=length
        )

    labels = rng.choices([0, 1, 7], weights=[3, 2, 1], k=300)
    documents = [(label, generate_document(label, 15)) for label in labels]
    documents += [
        (40, generate_document(40, 15)),
        (0, []),
        (1, generate_document(1, 400)),
    ]
    return stage(
        spark.createDataFrame([(n, *row) for n, row in enumerate(documents)], SCHEMA)
    )


def collect_matrices(df, labels):
    feature_rows = with_vectors(df, NUM_FEATURES).orderBy("id").collect()
    one_hot = np.array(
        [[row.label == label for label in labels] for row in feature_rows]
    )
    return np.array([row.features.toArray() for row in feature_rows]), one_hot


def collect_probabilities(predictions_df):
    return np.array([row.probability for row in predictions_df.orderBy("id").collect()])


def compute_mllib_probabilities(estimator, df):
    model = estimator.fit(with_vectors(Examples(df).numbered(), NUM_FEATURES))
    predictions_df = model.transform(with_vectors(df, NUM_FEATURES))
    return collect_probabilities(
        predictions_df.withColumn("probability", vector_to_array(col("probability")))
    )


@pytest.mark.parametrize(
    "trainer",
    [
        *TRAINERS,
        Logistic(NUM_FEATURES, use_idf=True),
        Forest(NUM_FEATURES, trees=10, use_idf=True),
    ],
    ids=repr,
)
def test_model_generalizes_and_round_trips_through_save_and_load(
    spark, rows, cleaner, tmp_path, trainer
):
    holdout_df = rows.where("id < 100")
    model = trainer.fit(Examples(rows.where("id >= 100")))
    predictions_df = model.predict(holdout_df)
    assert predictions_df.where("label = prediction").count() >= 80
    assert np.allclose(collect_probabilities(predictions_df).sum(axis=1), 1)

    bundle = ModelBundle(model, cleaner, {"Sport": 0}, {"trainer": repr(trainer)})
    bundle.save(spark, str(tmp_path))
    loaded_bundle = ModelBundle.load(spark, str(tmp_path))
    assert (loaded_bundle.cleaner, loaded_bundle.dictionary) == (cleaner, {"Sport": 0})
    assert_rows_equal(loaded_bundle.classifier.predict(holdout_df), predictions_df)
    with pytest.raises(FileExistsError):
        bundle.save(spark, str(tmp_path))


@pytest.mark.parametrize("trainer", TRAINERS, ids=repr)
def test_fit_accepts_single_example_and_rejects_empty_input(spark, trainer):
    single_row_df = spark.createDataFrame(
        [("Café", [])], "label string, terms array<string>"
    )
    assert (
        trainer.fit(Examples(single_row_df)).predict(single_row_df).first().prediction
        == "Café"
    )
    with pytest.raises(NoExamplesError):
        trainer.fit(Examples(single_row_df.limit(0)))


def test_naive_bayes_matches_mllib(rows):
    actual = collect_probabilities(
        NaiveBayes(NUM_FEATURES).fit(Examples(rows)).predict(rows)
    )
    assert np.allclose(
        actual, compute_mllib_probabilities(classification.NaiveBayes(), rows)
    )


def test_converged_logistic_regression_matches_mllib(rows):
    estimator = classification.LogisticRegression(regParam=0.1, maxIter=3000, tol=1e-14)
    actual = collect_probabilities(
        ConvergedLogistic(NUM_FEATURES).fit(Examples(rows)).predict(rows)
    )
    assert np.allclose(
        actual, compute_mllib_probabilities(estimator, rows), rtol=2e-3, atol=0
    )


def test_fit_raises_on_non_convergence(rows):
    with pytest.raises(RuntimeError, match="convergence"):
        ConvergedLogistic(NUM_FEATURES, max_iterations=2).fit(Examples(rows))


def test_svm_converges_to_zero_gradient(rows):
    model = Svm(NUM_FEATURES, iterations=30, use_idf=True).fit(Examples(rows))
    counts, one_hot = collect_matrices(rows, model.labels)
    tfidf = counts * model.idf
    signs = np.where(one_hot, 1, -1)
    signed_hinge = signs * np.maximum(
        0, 1 - signs * (tfidf @ model.weights.T + model.intercepts)
    )
    assert np.allclose(signed_hinge.T @ tfidf / len(counts), model.weights, atol=1e-4)
    assert np.allclose(signed_hinge.mean(axis=0), 0, atol=1e-4)


def test_tree_aggregation_computes_correct_gradient(rows, monkeypatch):
    monkeypatch.setattr("copydesk.models.examples._MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(descent, "_SUMS_PER_TASK", 2)
    examples = Examples(rows.repartition(8))
    _, gradient = descent.HashedExamples(examples, NUM_FEATURES).mean_loss(
        np.zeros((4, NUM_FEATURES + 1)),
        lambda margins, one_hot: (margins, one_hot * 1.0),
    )
    counts, one_hot = collect_matrices(rows, examples.labels)
    assert np.allclose(gradient[:, :-1], one_hot.T @ counts / len(counts))


def test_near_ties_resolve_to_first_label_and_long_texts_do_not_overflow(spark):
    model = LinearModel(
        [2, 5, 9], np.array([0, 5e-10, -1]), np.array([[0.0], [0.0], [1.0]])
    )
    texts_df = spark.createDataFrame([(0, 0, []), (1, 0, ["x"] * 5000)], SCHEMA)
    predictions_df = model.predict(texts_df).select("id", "prediction", "confidence")
    assert_rows_equal(
        predictions_df, [(0, 2, float(1 / (2 + np.exp(-1)))), (1, 9, 1.0)]
    )


def test_trains_saves_and_scores_model_too_large_to_broadcast(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [(n, n, [f"word{n}"] * 3) for n in range(33)], SCHEMA
    )
    NaiveBayes(2**18).fit(Examples(texts_df)).save(spark, f"{tmp_path}/model")
    predictions_df = LinearModel.load(spark, f"{tmp_path}/model").predict(texts_df)
    assert_rows_equal(
        predictions_df.select("id", "prediction"), [(n, n) for n in range(33)]
    )


def test_join_scoring_matches_broadcast_scoring(rows, monkeypatch):
    folds_df = rows.union(rows.where("id = 0")).withColumn("fold", col("id") % 2)
    candidates = [NaiveBayes(6), NaiveBayes(NUM_FEATURES), NaiveBayes(7, use_idf=True)]
    broadcast_scored_df = tuning.predict_out_of_fold(folds_df, candidates, folds=2)
    monkeypatch.setattr("copydesk.models.linear.MAX_BROADCAST_WEIGHTS", 0)
    assert_rows_equal(
        tuning.predict_out_of_fold(folds_df, candidates, folds=2), broadcast_scored_df
    )


def test_random_forest_is_independent_of_input_partitioning(rows):
    single_partition_model, multi_partition_model = (
        Forest(NUM_FEATURES).fit(Examples(rows.repartition(n))) for n in (1, 7)
    )
    assert_rows_equal(
        single_partition_model.predict(rows), multi_partition_model.predict(rows)
    )


def test_rejects_oversized_model_before_training(rows):
    with pytest.raises(TooLargeError):
        Logistic(num_buckets=2**24).fit(Examples(rows))


def test_load_model_raises_on_unknown_name(spark, data_dir):
    with pytest.raises(KeyError):
        load_model(read_table(spark, data_dir, "saved_models"), "missing")


@pytest.mark.parametrize(
    "candidates",
    [
        [
            NaiveBayes(6),
            NaiveBayes(7),
            NaiveBayes(6, use_idf=True),
            NaiveBayes(NUM_FEATURES),
        ],
        [Logistic(6), NaiveBayes(NUM_FEATURES)],
        [Forest(NUM_FEATURES), NaiveBayes(NUM_FEATURES)],
    ],
    ids=["bayes", "linear", "mixed"],
)
def test_cross_validation_matches_fitting_each_fold_separately(rows, candidates):
    folds_df = rows.withColumn("fold", col("id") % 2)
    expected = []
    for candidate_idx, candidate in enumerate(candidates):
        for fold in range(2):
            model = candidate.fit(Examples(folds_df.where(col("fold") != fold)))
            for row in model.predict(folds_df.where(col("fold") == fold)).collect():
                expected.append(
                    (candidate_idx, fold, row.label, row.prediction, row.probability[1])
                )
    assert_rows_equal(
        tuning.predict_out_of_fold(folds_df, candidates, folds=2), expected
    )


def test_tuning_auc_is_exact_below_histogram_resolution(spark):
    scores = [(0, 0.5), (1, 0.5 + 1e-9), (0, 0.5 + 2e-9), (2, 0.5 + 3e-9)]
    predictions_df = spark.createDataFrame(
        scores, "label int, score double"
    ).withColumns({"candidate": lit(0), "fold": lit(0)})
    assert tuning.rank_candidates(predictions_df, "auc").first().mean_score == 0.75


@pytest.mark.parametrize(
    ("labels", "auc"), [({"A": 0, "B": 1}, 1.0), ({"C": 0, "B": 1}, 0.5)]
)
def test_compare_metrics_uses_training_label_mapping_for_auc(spark, labels, auc):
    """P(B) is highest for B and lowest for A, so the AUC depends on which section has label 0."""
    terms_by_section = {"A": ["a", "a"], "B": ["b", "b"], "C": ["b", "c"]}
    rows = [
        (fold, *example) for fold in range(3) for example in terms_by_section.items()
    ]
    examples_df = spark.createDataFrame(
        rows, "fold int, label string, terms array<string>"
    )
    metrics_df = compare_metrics(examples_df, examples_df, [NaiveBayes()], labels)
    assert metrics_df.where("metric = 'auc'").first().mean_score == auc


def test_tuning_selects_best_candidate_and_breaks_ties_by_order(rows):
    candidates = [NaiveBayes(2), NaiveBayes(1000), NaiveBayes(2000)]
    best, scores = tuning.select_best(
        rows.withColumn("fold", col("id") % 3), candidates
    )
    assert scores[best] == max(scores.values()) > scores[candidates[0]]
    assert tuning.select_best(rows.withColumn("fold", lit(0)), candidates) == (
        candidates[0],
        {},
    )


def test_multi_pass_backtest_matches_single_pass(rows):
    start_date = date(1969, 12, 20)
    dated_df = rows.withColumn("day", date_add(lit(start_date), col("id") % 22))
    single_pass_df = weekly_backtest(dated_df, 10, NaiveBayes(NUM_FEATURES))
    assert_rows_equal(
        single_pass_df.select("week_start"),
        [(start_date + timedelta(n),) for n in (2, 9, 16)],
    )
    assert_rows_equal(
        weekly_backtest(dated_df, 10, NaiveBayes(NUM_FEATURES), max_weights=1),
        single_pass_df,
    )


def test_byte_ngram_detector_always_predicts_known_language(spark):
    train_rows = [("ru", "привет мир"), ("en", "hello world"), ("en", "well then")]
    detector = fit_detector(
        spark.createDataFrame(train_rows, "lang string, text string")
    )
    texts_df = spark.createDataFrame(
        enumerate(["мир", "hello", "", None]), "id int, text string"
    )
    assert_rows_equal(
        predict_language(texts_df, detector), list(enumerate(["ru", "en", "en", "en"]))
    )

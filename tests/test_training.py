"""Train models on the sample tables and check their accuracy on held-out articles."""

import numpy as np
import pytest

from copydesk.models.forest import Forest
from copydesk.models.svm import Svm
from copydesk.plans.training import train_on_pages
from copydesk.queries import training
from copydesk.queries.inputs import POST_TRAINING_PERIOD, TRAINING_PERIOD
from copydesk.queries.inputs_sql import ARTICLE_TERMS, IN_TRAINING, bucket_counts
from copydesk.queries.training_sql import (
    COMPARE_TERM_WEIGHTING,
    HOLDOUT_PREDICTIONS_BY_NUM_BUCKETS,
)
from copydesk.sources.pages import read_pages
from copydesk.sources.tables import table_path
from copydesk.sources.words import load_cleaner
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_search_page,
    result,
    settings,
    create_input_df,
)


def accuracy(pdf):
    return (pdf.section_name == pdf.predicted_section).mean()


@pytest.fixture(scope="module")
def stated(data_dir):
    return connect_duckdb(data_dir).sql(HOLDOUT_PREDICTIONS_BY_NUM_BUCKETS).df()


@pytest.fixture
def fitted_svms(monkeypatch):
    models, original_fit = [], Svm.fit

    def fit_and_record(trainer, examples):
        models.append(original_fit(trainer, examples))
        return models[-1]

    monkeypatch.setattr(Svm, "fit", fit_and_record)
    return models


def assert_covers_later_results(actual_pdf, expected_pdf):
    columns = ["fetch_id", "pos", "section_name"]
    assert sorted(actual_pdf[columns].values.tolist()) == sorted(
        expected_pdf[columns].drop_duplicates().values.tolist()
    )


@pytest.mark.parametrize(
    ("job", "least_accuracy"),
    [
        (training.train_logistic_job, {10: 0.04, 100: 0.25, 1000: 0.33}),
        (training.train_random_forest_job, {10: 0.03, 100: 0.06, 1000: 0.11}),
    ],
    ids=["lr", "rf"],
)
def test_tuned_models_meet_minimum_holdout_accuracy(
    spark, data_dir, stated, job, least_accuracy
):
    pdf = job(spark, data_dir).toPandas()
    (num_buckets,) = pdf.num_buckets.unique()
    assert least_accuracy[num_buckets] <= accuracy(pdf) < 0.95
    assert pdf.confidence.between(0, 1).all()
    assert_covers_later_results(pdf, stated)


def test_tuned_naive_bayes_matches_reference_sql_for_selected_num_buckets(
    spark, data_dir, stated
):
    actual = training.train_naive_bayes_job(spark, data_dir).toArrow()
    expected_pdf = stated[stated.num_buckets == actual["num_buckets"][0].as_py()]
    assert_rows_equal(actual, list(expected_pdf.itertuples(index=False, name=None)))


def test_svm_predicts_holdout_from_tfidf(spark, data_dir, stated, fitted_svms):
    pdf = training.train_svm_job(spark, data_dir).toPandas()
    assert [model.idf is not None for model in fitted_svms] == [True]
    assert 0.5 <= accuracy(pdf) < 0.95
    assert np.isfinite(pdf.margin).all()
    assert_covers_later_results(pdf, stated)


def test_forest_is_independent_of_holdout_data_and_file_layout(
    spark, data_dir, tmp_path
):
    def train_and_predict(pages_dir, name):
        model_dir = str(tmp_path / name)
        cleaner = load_cleaner(spark, data_dir)
        return train_on_pages(
            spark,
            TRAINING_PERIOD,
            pages_dir,
            model_dir,
            cleaner,
            [Forest()],
            testing=POST_TRAINING_PERIOD,
        ).select("fetch_id", "pos", "prediction", "confidence")

    original_dir = table_path(data_dir, "search_pages")
    augmented_dir = str(tmp_path / "pages")
    holdout_pages = [
        make_search_page(n, [result(n, published="2018-12-01T00:00:00Z")] * 50)
        for n in range(1, 20)
    ]
    pages_df = read_pages(spark, original_dir).union(
        create_input_df(spark, "search_pages", holdout_pages)
    )
    pages_df.repartition(7).write.parquet(augmented_dir)

    actual_df = train_and_predict(augmented_dir, "second").where(
        "fetch_id NOT BETWEEN 1 AND 19"
    )
    assert_rows_equal(actual_df, train_and_predict(original_dir, "first"))


def test_only_holdout_rows_are_scored(spark, data_dir):
    pdf = training.evaluate_random_holdout(spark, data_dir).toPandas()
    is_holdout = pdf.side == "holdout"
    assert (pdf.predicted_section.notna() == is_holdout).all()
    assert (pdf.confidence.notna() == is_holdout).all()
    assert 0.3 <= accuracy(pdf[is_holdout]) < 0.95


def test_logistic_grid_search_prefers_more_buckets(spark, data_dir):
    pdf = training.tune_logistic_grid(spark, data_dir).toPandas()
    assert sorted(pdf.penalty) == ["0.01"] * 3 + ["0.1"] * 3
    assert pdf.n_articles.nunique() == 1
    (best_f1,) = pdf[pdf.is_best].mean_f1
    assert 0.35 <= best_f1 == pdf.mean_f1.max() <= 0.9
    assert best_f1 > pdf[pdf.num_buckets == 10].mean_f1.max()


def test_forest_grid_search_prefers_more_buckets(spark, data_dir):
    pdf = training.tune_forest_grid(spark, data_dir).toPandas().set_index("num_buckets")
    assert pdf.is_best.sum() == 1
    assert pdf.mean_f1[pdf.is_best].item() == pdf.mean_f1.max() > pdf.mean_f1[10]


def test_tuning_on_f1_selects_num_buckets_with_best_holdout_accuracy(spark, data_dir):
    pdf = training.compare_tuning_metrics(spark, data_dir).toPandas()
    reference_pdf = (
        connect_duckdb(data_dir)
        .sql(f"FROM ({COMPARE_TERM_WEIGHTING}) WHERE weighting = 'tf'")
        .df()
    )
    expected = pdf.num_buckets.map(reference_pdf.set_index("num_buckets").accuracy)
    assert len(pdf) == 9 and np.allclose(pdf.later_accuracy, expected)
    accuracy_by_metric = pdf[pdf.is_best].set_index("metric").later_accuracy
    assert (
        len(accuracy_by_metric) == 3
        and accuracy_by_metric["weighted_f1"] == expected.max()
    )


def test_all_four_classifiers_learn_from_raw_counts(spark, data_dir, fitted_svms):
    pdf = training.compare_models(spark, data_dir).toPandas().set_index("model_name")
    assert pdf.accuracy[["lr", "nb", "svm"]].between(0.5, 0.95).all()
    assert [model.idf for model in fitted_svms] == [None]
    assert pdf.accuracy["rf"] > 0.15
    assert np.allclose(pdf.accuracy, pdf.weighted_recall)


@pytest.mark.parametrize("query", [training.tune_forest_grid, training.compare_models])
def test_forest_is_independent_of_partitioning_and_cores(
    spark, small_data_dir, monkeypatch, query
):
    baseline = query(spark, small_data_dir).toArrow()
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with settings(spark, files_maxPartitionBytes="32k", shuffle_partitions="3"):
        assert_rows_equal(query(spark, small_data_dir), baseline)


def test_converged_probabilities_match_plain_gradient_descent(spark, small_data_dir):
    sparse_counts = connect_duckdb(small_data_dir).sql(
        f"""WITH {ARTICLE_TERMS}, {bucket_counts()}
        SELECT id, section_name, coalesce(bucket, 0) AS bucket, coalesce(n, 0) AS n
        FROM english LEFT JOIN counts USING (id) WHERE {IN_TRAINING} AND section_name NOTNULL"""
    )
    counts_pdf = sparse_counts.df().pivot_table(
        "n", ["id", "section_name"], "bucket", fill_value=0
    )
    sections = counts_pdf.index.get_level_values("section_name").to_numpy()
    one_hot_labels = sections[:, None] == np.unique(sections)
    x = ((counts_pdf - counts_pdf.mean()) / counts_pdf.std()).fillna(0).to_numpy()

    # The weights remain a linear combination of the rows, so optimize the dual coefficients.
    gram, n = x @ x.T, len(x)
    learning_rate = 1 / (np.linalg.eigvalsh(gram)[-1] / n + 0.1)
    dual_coef = np.zeros(one_hot_labels.shape)
    intercepts = np.zeros(one_hot_labels.shape[1])
    for _ in range(60_000):
        exp_logits = np.exp(gram @ dual_coef + intercepts)
        probability = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        dual_coef -= learning_rate * (
            (probability - one_hot_labels) / n + 0.1 * dual_coef
        )
        intercepts -= 2 * (probability - one_hot_labels).mean(axis=0)

    actual_df = training.fit_logistic_to_convergence(spark, small_data_dir).orderBy(
        "article_id"
    )
    assert np.allclose(
        actual_df.toPandas().own_probability, probability[one_hot_labels], rtol=1e-3
    )

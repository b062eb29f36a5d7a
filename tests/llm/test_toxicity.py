"""The insults and threats in this file are synthetic test data."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from copydesk.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import create_df, generate_words, with_edge_case_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def get_toxicity_evidence(text):
    return ToxicityModel().match(pa.array([text], pa.string()))[1][0, 1]


@pytest.mark.parametrize(
    ("worse", "milder"),
    [
        ("You are an idiot.", "What an idiot."),
        ("What a total idiot.", "What an idiot."),
        ("What an idiot.", "You are not an idiot."),
        ("What an idiot.", "You aren’t an idiot."),
        ("What an idiot.", "She said you are an idiot."),
        ("What an idiot.", 'The word "idiot" is rude to you.'),
        ("Not now, idiot.", "Not an idiot."),
        ("He said so. Idiot!", "He said so, idiot!"),
        ('An open " quote\nidiot', 'An open " quote idiot'),
        ("You idiot", "You are late. Idiot"),
        ("I will kill you.", "I will not kill you."),
        ("I will kill you.", "We will kill the process."),
        ("We will kill the process.", "Weeds kill them."),
    ],
)
def test_term_weight_depends_on_context(worse, milder):
    assert get_toxicity_evidence(worse) > get_toxicity_evidence(milder)


def test_model_generalizes_to_unseen_suffixes_despite_many_duplicates(spark):
    rng, rows, labels = random.Random(1), [], []
    for i in range(400):
        words = generate_words(rng, rng.randrange(20, 120), 300)
        is_toxic = i % 5 == 0
        suffixes = ["ish", "er", "ly", "o"] if i < 300 else ["ification"]
        for _ in range(2 * is_toxic):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["blarg", "snurf"]) + rng.choice(suffixes),
            )
        rows.append((i, " ".join(words)))
        labels.append((i, int(is_toxic)))
    near_duplicates = [(1_000 + n, f"{rows[0][1]} copy{n}") for n in range(300)]
    docs = create_df(spark, rows + near_duplicates + [rows[0]] * 50)
    train_labels = [*labels[:300], *((doc_id, 1) for doc_id, _ in near_duplicates)]
    model = fit_toxicity(
        docs,
        create_df(
            spark, [*train_labels, labels[0], (1, None), (None, 1)], LABELS_SCHEMA
        ),
    )
    held_out = score_toxicity(docs.where("doc_id BETWEEN 300 AND 399"), model).collect()
    assert (
        sorted((row.doc_id, int(row.score >= 0.5)) for row in held_out) == labels[300:]
    )


def test_default_model_scores_all_rows_without_labels(spark):
    rows = with_edge_case_rows(
        ["fine", "also fine", "good", "nice", "You moron! " * 5_000]
    )
    docs = create_df(spark, rows).withColumns({"score": lit("mine"), "toxic": lit(1)})
    scored = score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, [], LABELS_SCHEMA))
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [(row.doc_id, row.n_clauses) for row in scored if row.score >= 0.5] == [
        (4, 5_000)
    ]


def test_empty_input_returns_no_scores(spark):
    assert score_toxicity(create_df(spark, []), ToxicityModel()).collect() == []

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = " ".join(generate_words(random.Random(0), 15))


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_df(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_end_to_end(spark, folder, tokenizer):
    rng = random.Random(1)
    a, b, c = (" ".join(generate_words(rng, 120)) for _ in range(3))
    # The email address is synthetic.
    texts = [
        a.upper(),
        a,
        f"{a} more",
        f"{b} {QUESTION} end",
        f"jo@example.org {c}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    docs = create_df(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA).withColumn(
        "aside", lit("mine")
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    decoded_docs = []
    for batch in corpus_pipeline.run(spark, folder).collect():
        matrix = np.frombuffer(batch.input_ids, batch.id_type).reshape(
            -1, batch.padded_length
        )
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, matrix):
            decoded_docs.append(
                (doc_id, tokenizer.encoding.decode(ids[: length - 1].tolist()))
            )
    assert sorted(decoded_docs) == [(1, a), (3, f"{b}  end"), (4, f"[EMAIL] {c}")]


def test_failed_run_resumes_from_last_checkpoint(spark, folder, monkeypatch, capsys):
    rows = [(1, QUESTION, None, None, None), (2, None, None, None, None)]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    arguments = ["--tables", folder, "--output", f"{folder}/out"]

    def failing_stage(spark, docs, sf_dir):
        return docs.where(assert_true(col("doc_id") < 0).isNull())

    stages = [("first", corpus_pipeline.filter_quality), ("second", failing_stage)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(PySparkException):
        corpus_pipeline.main(arguments)

    stages[:] = [("first", failing_stage), ("second", corpus_pipeline.pack)]
    corpus_pipeline.main(arguments)
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["first", "1"], ["second", "1"]]
    assert spark.read.parquet(report[-1][2]).first().doc_ids == [1]
    with pytest.raises(ValueError, match="not made from"):
        corpus_pipeline.run_with_checkpoints(spark, f"{folder}/other", f"{folder}/out")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_cleaning_stage_preserves_schema_on_empty_input(spark, folder, stage):
    docs = create_df(spark, [], DOCUMENTS_SCHEMA)
    cleaned_df = stage(spark, docs, folder)
    assert (cleaned_df.dtypes, cleaned_df.collect()) == (docs.dtypes, [])

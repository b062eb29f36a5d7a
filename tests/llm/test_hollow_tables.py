"""Operator tests for tables that contain only null or empty text, or invalid UTF-8."""

import pytest
from pyspark.sql.functions import col, explode, lit

from copydesk.llm import (
    credentials,
    decontamination,
    jaccard,
    packing,
    pii,
    quality,
    substrings,
)
from copydesk.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import create_df

# The invalid UTF-8 sequences are synthetic test data.
TEXTS = {
    "missing": [None, None, b""],
    "broken": [b"caf\xc3 \xff\xfe ok", b"\x80", b"a\xf0\x9f"],
}


@pytest.mark.parametrize("texts", TEXTS.values(), ids=TEXTS)
def test_operators_preserve_all_rows(spark, tagger, tokenizer, texts):
    raw_df = create_df(spark, list(enumerate(texts)), "doc_id bigint, text binary")
    docs = raw_df.withColumns(
        {"text": col("text").cast("string"), "nothing": lit(None)}
    )
    labels = docs.select("doc_id", lit(1).alias("toxic"))
    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    results = [
        credentials.scan_secrets(docs, owner="nothing", repository="nothing"),
        decontamination.remove_contamination(docs, benchmark, max_hit_percent=100),
        jaccard.keep_one_per_class(docs),
        packing.pack_batches(docs, tokenizer).select(
            explode("doc_ids").alias("doc_id")
        ),
        pii.mask_pii(docs, tagger),
        quality.evaluate_quality(docs),
        substrings.remove_repeated_passages(docs),
        score_toxicity(docs, fit_toxicity(docs, labels)),
    ]
    for result_df in results:
        assert sorted(row.doc_id for row in result_df.collect()) == [0, 1, 2]

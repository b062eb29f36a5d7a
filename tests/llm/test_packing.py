import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from copydesk.llm.packing import BatchingConfig, optimal_bounds, pack_batches
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_words, sort_rows

SMALL_BATCHING = BatchingConfig(
    max_length=64, n_buckets=4, batch_tokens=256, shard_batches=40
)


def compute_total_padding(histogram, bounds):
    return sum(
        n * (min(b for b in bounds if b >= size) - size)
        for size, n in histogram.items()
    )


def decode_input_ids(batch):
    return np.frombuffer(batch.input_ids, batch.id_type).reshape(
        -1, batch.padded_length
    )


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_bounds_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = [
        (*splits, longest)
        for n in range(n_buckets)
        for splits in combinations(shorter, n)
    ]
    bounds = optimal_bounds(histogram, n_buckets)
    assert len(bounds) <= n_buckets
    assert compute_total_padding(histogram, bounds) == min(
        compute_total_padding(histogram, candidate) for candidate in candidates
    )


@settings(max_examples=300)
@given(
    st.lists(st.none() | st.text("ts' \n\t1.é😀  　\x85\x1c", max_size=30), max_size=5)
)
def test_encode_column_matches_per_text_encoding(tokenizer, texts):
    ids, counts = tokenizer.encode_column(pa.array(texts, pa.string()))
    expected = [tokenizer.encoding.encode_ordinary(text or "") for text in texts]
    assert counts.tolist() == [len(tokens) for tokens in expected]
    assert ids.tolist() == [token for tokens in expected for token in tokens]


def test_batches_respect_token_budget_and_round_trip_texts(spark, tokenizer):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, rng.randrange(70))) for _ in range(150)]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS, "<|endoftext|>"]), (None, "no id")]
    docs = create_df(spark, rows).withColumn("length", lit("mine"))
    batches = pack_batches(docs, tokenizer, SMALL_BATCHING).collect()

    pieces = defaultdict(dict)
    for batch in batches:
        matrix = decode_input_ids(batch)
        assert (
            matrix.size
            == batch.n_tokens + batch.n_padding
            <= SMALL_BATCHING.batch_tokens
        )
        for doc_id, piece, length, ids in zip(
            batch.doc_ids, batch.pieces, batch.lengths, matrix
        ):
            assert (
                piece not in pieces[doc_id]
                and (ids[length:] == tokenizer.n_ordinary).all()
            )
            pieces[doc_id][piece] = ids[:length].tolist()
    for doc_id, text in rows:
        *ids, eos_id = (
            token for _, tokens in sorted(pieces[doc_id].items()) for token in tokens
        )
        assert (tokenizer.encoding.decode(ids), eos_id) == (
            text or "",
            tokenizer.n_ordinary,
        )

    assert len({batch.padded_length for batch in batches}) == SMALL_BATCHING.n_buckets
    partial_batches = [
        b
        for b in batches
        if (b.n_sequences + 1) * b.padded_length <= SMALL_BATCHING.batch_tokens
    ]
    assert len(partial_batches) == len(
        {(batch.bucket, batch.shard) for batch in partial_batches}
    )
    assert sort_rows(
        pack_batches(docs.repartition(3), tokenizer, SMALL_BATCHING).collect()
    ) == sort_rows(batches)


def test_duplicate_rows_are_all_packed_and_distributed_across_shards(spark, tokenizer):
    batching = BatchingConfig(max_length=8, batch_tokens=8, shard_batches=20)
    batches = pack_batches(create_df(spark, [(1, "same")] * 400), tokenizer, batching)
    shard_sizes = [n for _, n in batches.groupBy("shard").sum("n_sequences").collect()]
    assert sum(shard_sizes) == 400 and max(shard_sizes) < 150


def test_empty_input_returns_no_batches(spark, tokenizer):
    assert pack_batches(create_df(spark, []), tokenizer).collect() == []

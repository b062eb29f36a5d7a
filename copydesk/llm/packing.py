"""Pack documents into padded batches, using length bucketing to minimize padding.

Documents are tokenized once and split into sequences. Bucket upper bounds are chosen by dynamic
programming over the histogram of sequence lengths. Each sequence is padded to its bucket's bound,
and each batch holds as many sequences from one bucket as fit in the token budget.

Long documents are split across sequences rather than truncated. Each document ends with an
end-of-text token, so a null or empty text produces a sequence with only that token. Duplicate rows
and null ids are preserved, other columns are ignored, and empty input produces no batches. Unless
the input contains duplicate rows, the output is independent of input partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from copydesk.llm import arrays, frames
from copydesk.llm.tokens import Tokenizer

_BATCH_SCHEMA = (
    "bucket int, shard bigint, batch int, padded_length int, n_sequences int, n_tokens bigint,"
    " n_padding bigint, doc_ids array<bigint>, pieces array<int>, lengths array<int>,"
    " id_type string, input_ids binary"
)


@dataclass(frozen=True)
class BatchingConfig:
    """Sequences have at most ``max_length`` tokens, and padded batches at most ``batch_tokens``.

    Each bucket is hash-partitioned into shards of about ``shard_batches`` batches, which bounds the
    work per task even for skewed buckets. Only the last batch of a shard can be partially filled.
    """

    max_length: int = 2_048
    n_buckets: int = 16
    batch_tokens: int = 16_384
    shard_batches: int = 128

    def __post_init__(self):
        if min(self.max_length, self.n_buckets, self.shard_batches) < 1:
            raise ValueError("lengths and counts must be positive")
        if self.batch_tokens < self.max_length:
            raise ValueError("a batch must have room for the longest sequence")


def optimal_bounds(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the upper bounds of at most ``n_buckets`` buckets that minimize total padding.

    For each added bucket, the optimal last split point is monotonic in the number of lengths
    covered, so the divide-and-conquer optimization applies. Ties go to the lower split point.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = arrays.counts_to_offsets(
        [histogram[length] for length in lengths.tolist()]
    )
    # cost[j] is the total padded size of the sequences with the j shortest lengths.
    cost = cum_counts * np.concatenate(([0], lengths))
    splits_by_round = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = cost.copy()
        splits = np.zeros(len(cost), np.int64)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_split, min(max_split, end - 1) + 1)
                totals = (
                    cost[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                best = int(totals.argmin())
                next_cost[end], splits[end] = totals[best], min_split + best
                stack.append((low, end - 1, min_split, min_split + best))
                stack.append((end + 1, high, min_split + best, max_split))
        cost = next_cost
        splits_by_round.append(splits)

    ends = [len(lengths)]
    for splits in reversed(splits_by_round):
        ends.append(splits[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end > 0]


def pack_batches(
    docs: DataFrame, tokenizer: Tokenizer, batching: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Pack documents into one row per batch, keyed by ``bucket``, ``shard`` and ``batch``.

    ``input_ids`` holds the raw bytes of a matrix of shape (``n_sequences``, ``padded_length``),
    padded with the end-of-text id; decode it with ``numpy.frombuffer(input_ids, id_type)``.
    ``doc_ids``, ``pieces`` and ``lengths`` give each sequence's source document, index within that
    document and unpadded length. ``n_tokens`` and ``n_padding`` are totals for the batch.
    """
    sequences_df = frames.settle(_tokenize(docs, tokenizer, batching.max_length))
    histogram = dict(sequences_df.groupBy("length").count().collect())
    bounds = optimal_bounds(histogram, batching.n_buckets) or [batching.max_length]
    batch_sizes = [batching.batch_tokens // bound for bound in bounds]

    bucket_sizes = np.bincount(
        np.searchsorted(bounds, list(histogram)), list(histogram.values()), 1
    )
    n_shards = (
        np.ceil(bucket_sizes / batch_sizes / batching.shard_batches)
        .astype(int)
        .tolist()
    )
    bucket = size(F.filter(lit(bounds), lambda bound: bound < col("length")))
    sharded_df = (
        sequences_df.withColumn("bucket", bucket)
        .withColumn("draw", xxhash64("doc_id", "piece", "tokens", "copy"))
        .withColumn("shard", pmod("draw", lit(n_shards)[col("bucket")]))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_BATCH_SCHEMA))
    end_of_text = tokenizer.n_ordinary

    def pack_shard(shard: pa.Table) -> pa.Table:
        columns = _fill_batches(shard.sort_by("draw"), bounds, batch_sizes, end_of_text)
        return pa.Table.from_batches([arrays.to_batch(columns, arrow_schema)])

    return sharded_df.groupBy("bucket", "shard").applyInArrow(pack_shard, _BATCH_SCHEMA)


def _tokenize(docs: DataFrame, tokenizer: Tokenizer, max_length: int) -> DataFrame:
    """Tokenize documents and split them into sequences of at most ``max_length`` tokens.

    ``tokens`` holds the ids as bytes, in the smallest dtype that fits them all. ``copy`` numbers
    the rows of a chunk that share an id and text. It acts as a salt, so even heavily duplicated
    rows are distributed across all shards.
    """

    def tokenize_chunk(chunk: pa.RecordBatch) -> arrays.Columns:
        ids, counts = tokenizer.encode_column(chunk["text"])
        end_of_text = tokenizer.n_ordinary
        stream = np.insert(
            ids.astype(_token_dtype(end_of_text)), np.cumsum(counts), end_of_text
        )
        row_indices, piece_indices = arrays.enumerate_lists(counts // max_length + 1)
        lengths = np.minimum(
            counts[row_indices] + 1 - piece_indices * max_length, max_length
        )
        tokens = arrays.to_binary(
            stream, arrays.counts_to_offsets(lengths * stream.itemsize)
        )
        salts = arrays.copy_numbers(chunk["key"].to_numpy())
        return (
            chunk["doc_id"].take(row_indices),
            salts[row_indices],
            piece_indices,
            lengths,
            tokens,
        )

    keyed_df = docs.select(
        "doc_id", frames.to_valid_utf8(), frames.document_key(unique_ids=False)
    )
    schema = "doc_id bigint, copy int, piece int, length int, tokens binary"
    return frames.map_chunks(keyed_df, tokenize_chunk, schema)


def _token_dtype(max_id: int) -> str:
    return "<u2" if max_id < 2**16 else "<u4"


def _fill_batches(
    shard: pa.Table, bounds: Sequence[int], batch_sizes: Sequence[int], pad_id: int
) -> arrays.Columns:
    bucket = shard["bucket"][0].as_py()
    shard_id = shard["shard"][0].as_py()
    padded_length = bounds[bucket]
    id_type = _token_dtype(pad_id)
    lengths = shard["length"].to_numpy()
    input_ids = np.full((len(shard), padded_length), pad_id, id_type)
    tokens = np.frombuffer(b"".join(shard["tokens"].to_pylist()), id_type)
    input_ids[np.arange(padded_length) < lengths[:, None]] = tokens

    batch_indices = np.arange(len(shard)) // batch_sizes[bucket]
    n_sequences = np.bincount(batch_indices)
    n_batches = len(n_sequences)
    n_tokens = arrays.sum_by(batch_indices, lengths.astype(np.int64), n_batches)
    metadata_columns = [
        shard[name].combine_chunks() for name in ("doc_id", "piece", "length")
    ]
    return (
        [bucket] * n_batches,
        [shard_id] * n_batches,
        np.arange(n_batches),
        [padded_length] * n_batches,
        n_sequences,
        n_tokens,
        n_sequences * padded_length - n_tokens,
        *(arrays.to_lists(values, n_sequences) for values in metadata_columns),
        [id_type] * n_batches,
        arrays.to_binary(
            input_ids.ravel(),
            arrays.counts_to_offsets(n_sequences * padded_length * input_ids.itemsize),
        ),
    )

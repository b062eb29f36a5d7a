from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from copydesk.llm import arrays
from copydesk.llm.words import Words
from tests.llm.support import split_words

TEXTS = st.lists(
    st.none() | st.text("ab é😀\n\t\x00", max_size=50) | st.just("a" * 40), max_size=6
)


@given(TEXTS)
def test_word_splitting_matches_regex_and_only_equal_words_share_hashes(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(TEXTS, st.randoms())
def test_span_removal_drops_only_selected_words(texts, rng):
    column = pa.array(texts, pa.string())
    words = Words(column)
    removal_mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    cleaned_texts = words.spans(removal_mask).replace_in(column).to_pylist()
    all_words = [word for text in texts for word in split_words(text)]
    assert [word for text in cleaned_texts for word in split_words(text)] == [
        word for word, is_removed in zip(all_words, removal_mask) if not is_removed
    ]
    assert [text is None for text in cleaned_texts] == [text is None for text in texts]


@given(st.lists(st.integers(0, 6)))
def test_duplicates_are_numbered_from_one_and_unique_values_get_zero(values):
    numbers = arrays.copy_numbers(np.array(values, np.uint64)).tolist()
    expected = [
        (value, number)
        for value, count in Counter(values).items()
        for number in (range(1, count + 1) if count > 1 else [0])
    ]
    assert sorted(zip(values, numbers)) == sorted(expected)


def test_chunking_preserves_rows_without_splitting_texts():
    texts = [
        "a" * size for size in (0, arrays.CHUNK_BYTES * 3, 5, arrays.CHUNK_BYTES, 1)
    ] + [None]
    chunks = list(arrays.iter_chunks([pa.record_batch({"text": texts})]))
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts

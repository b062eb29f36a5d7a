"""Sample tables plus synthetic edge cases, written in random order as multi-file Parquet tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from copydesk.sources.tables import SCHEMAS, table_path
from tests.support import at, make_search_page, result

LOWEST, HIGHEST = -(2**63), 2**63 - 1
TEXTS = [
    None,
    "",
    "the",
    "the 2019 !!!",
    "THE B2B\x1cwolves\x0bof\x01it\x7f ½€ café café 🙂 a||b",
    "the " + "goal vote " * 3000,
    "der und для",
]
SECTIONS = ["Abroad", "abroad", "Abroad ", "", None, "\U0001d400", "Ａ", "a/b=c"]
BOUNDARY_TIMESTAMPS = [
    "2018-10-02T23:59:59.999999",
    "2018-10-03",
    "2018-11-03T23:59:59.999999",
    "2018-11-04",
]
# Timestamps on day and window boundaries, plus an outlier.
EVENT_TIMESTAMPS = [
    None,
    "2019-01-02",
    "2019-01-01T23:59:59.999999",
    "2018-12-31T00:15",
    "2001-01-01",
]
PROBABILITIES = [
    None,
    [],
    [0.5],
    [None, float("nan")],
    [1.0, 0.0],
    [2.0, -1.0],
    [0.1, 0.3],
]


def _cycle(values, index):
    return values[index % len(values)]


def _cycle_timestamp(timestamps, index):
    return _cycle(timestamps, index) and at(_cycle(timestamps, index))


def _build_edge_case_rows():
    ids = [LOWEST, HIGHEST, HIGHEST - 1, *range(-30, 30)]
    articles = [
        dict(
            article_id=key,
            published_at=_cycle_timestamp([*BOUNDARY_TIMESTAMPS, None], i),
            section_name=_cycle(SECTIONS, i),
            headline=_cycle([None, "", "Of the "], i),
            body_text=_cycle(TEXTS, i),
        )
        for i, key in enumerate(ids)
    ]
    publish_timestamps = [*BOUNDARY_TIMESTAMPS, "2019-01-01T00:00"]
    results = [
        result(
            key,
            _cycle(SECTIONS, i),
            _cycle_timestamp(publish_timestamps, i).isoformat(),
            bodyText=_cycle(TEXTS, i),
        )
        for i, key in enumerate(ids)
    ]
    prefixes = [b"0||", b"5||", b"9" * 18 + b"||", b"x||", b"\xff", b"1|||"]
    messages = [
        dict(
            message_id=key,
            msg_value=_cycle(prefixes, i) + (_cycle(TEXTS, i) or "").encode(),
            event_ts=_cycle_timestamp(EVENT_TIMESTAMPS, i),
        )
        for i, key in enumerate(ids)
    ]
    log_entries = [
        dict(
            entry_id=key,
            batch_id=_cycle([0, -1, HIGHEST], i),
            model_name=_cycle(["lr", ""], i),
            article_id=_cycle([None, 1, 2, key], i),
            event_ts=_cycle_timestamp(EVENT_TIMESTAMPS, i),
            cleaned_text=_cycle(
                [None, "", " ", "a  A\ta\n", "é 🙂 Ａ \U0001d400", "x " * 999], i
            ),
            label=_cycle([0, 1, None, -1, HIGHEST], i // 2),
            probability=_cycle(PROBABILITIES, i),
            prediction=_cycle([1, None, 0, 77], i // 3),
        )
        for i, key in enumerate(ids)
    ]
    return {
        "news_articles": articles + [articles[11]] * 100,
        "search_pages": [
            make_search_page(LOWEST, results, announced=7),
            make_search_page(HIGHEST, [None]),
            make_search_page(0, []),
        ],
        "topic_messages": [*messages, dict(message_id=99)],
        "prediction_log": [
            *log_entries,
            dict(entry_id=99, batch_id=999, model_name="unscored"),
        ],
        "documents": [
            dict(doc_id=-i - 1, text=text, lang="xx") for i, text in enumerate(TEXTS)
        ],
    }


def write_edge_case_tables(source_dir, target_dir):
    edge_cases = _build_edge_case_rows()
    for name in SCHEMAS:
        sample = pq.read_table(table_path(source_dir, name))
        table = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_cases.get(name, []), sample.schema)]
        )
        table_dir = Path(table_path(target_dir, name))
        table_dir.mkdir()
        permutation = np.random.default_rng(7).permutation(table.num_rows)
        for file_index, row_indices in enumerate(np.array_split(permutation, 2)):
            pq.write_table(table.take(row_indices), table_dir / f"{file_index}.parquet")

import json
from datetime import date

import pytest

from copydesk.operators.crawls import crawl_report
from copydesk.operators.labels import build_label_mapping
from copydesk.plans.archive import update_archive
from copydesk.plans.intake import validate_pages
from copydesk.sources.pages import validate_results, explode_page_results
from tests.support import (
    assert_rows_equal,
    at,
    make_search_page,
    result,
    collect_sorted_rows,
    create_input_df,
)

VALID_PAYLOAD = make_search_page(0, [result(1), result(2)])["payload"]
# Synthetic API responses that are deliberately malformed.
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "<html>502</html>",
    VALID_PAYLOAD + "}",
    VALID_PAYLOAD + "]",
    VALID_PAYLOAD + " junk",
    VALID_PAYLOAD + VALID_PAYLOAD,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("goals", "go\\xals"),
    VALID_PAYLOAD.replace("goals", "go\nals"),
    VALID_PAYLOAD.replace('"id": 1', '"id": NaN'),
    VALID_PAYLOAD.replace('"pages": 1', '"unused": [1,,2], "pages": 1'),
    '{"response": {"status": "error"}}',
    '{"response": {"results": null}}',
    '{"response": {"results": {"id": 1}}}',
    '{"response": {"results": "[]"}}',
    '{"response": [{"results": []}]}',
    *(VALID_PAYLOAD[:length] for length in range(1, len(VALID_PAYLOAD))),
]


def create_pages_df(spark, *pages):
    return create_input_df(spark, "search_pages", pages)


def test_quarantines_entire_malformed_page_with_raw_payload(spark):
    pages_df = create_pages_df(
        spark,
        *(
            make_search_page(n, payload=payload)
            for n, payload in enumerate(INVALID_PAYLOADS)
        ),
    )
    validated_df = validate_results(pages_df).select(
        "fetch_id", "pos", "article_id", "reason", "raw"
    )
    assert_rows_equal(
        validated_df,
        [
            (n, -1, None, "bad_page", payload)
            for n, payload in enumerate(INVALID_PAYLOADS)
        ],
    )


def test_malformed_value_does_not_affect_other_fields_or_results(spark):
    invalid_id_results = [
        result(value) for value in ("7", 1.5, 2.0, True, [1], {"a": 1}, 2**63)
    ]
    results = [
        None,
        5,
        "text",
        [result(9)],
        {**result(3), "fields": 1},
        *invalid_id_results,
        result(2**62),
    ]
    pretty_json = json.dumps(
        {"response": {"pages": "many", "results": results}}, indent=1
    )

    parsed_df = explode_page_results(
        create_pages_df(
            spark, make_search_page(0, payload=pretty_json), make_search_page(1, [])
        )
    )
    expected = [(None, None, None)] * 4 + [(3, "Sport", None)]
    expected += [(None, "Sport", "The goals ")] * 7 + [(2**62, "Sport", "The goals ")]
    assert_rows_equal(
        parsed_df.select("pos", "article_id", "section_name", "headline"),
        [(pos, *row) for pos, row in enumerate(expected)],
    )


def test_parses_only_valid_timestamps(spark):
    cases = {
        "2018-10-03T16:00:00Z": at("2018-10-03T16:00"),
        "2018-10-03T16:00Z": at("2018-10-03T16:00"),
        "2018-10-03T16:00:00.000123Z": at("2018-10-03T16:00:00.000123"),
        "2018-10-03T18:30:00+02:30": at("2018-10-03T16:00"),
        "2018-10-03T16:00:00": None,
        "2018-10-03": None,
        "2018-02-30T00:00:00Z": None,
        "2018-10-03T25:00:00Z": None,
        "2018-10-03T16:00:00Z\n": None,
        "now": None,
        1538582400: None,
    }
    parsed_df = explode_page_results(
        create_pages_df(
            spark, make_search_page(0, [result(1, published=t) for t in cases])
        )
    )
    assert_rows_equal(
        parsed_df.select("pos", "published_at"), list(enumerate(cases.values()))
    )


def test_every_result_is_either_stored_or_quarantined(spark, tmp_path):
    results = [
        result(1, headline="", bodyText=""),
        result(None, section=None),
        result(3, published="soon", headline=None),
        result(4, section=None),
        result(5, headline=None, bodyText=None),
        result(6, bodyText=None),
    ]
    valid_df, quarantine_df = validate_pages(
        create_pages_df(spark, make_search_page(0, results)), str(tmp_path)
    )

    assert_rows_equal(valid_df.select("pos"), [(0,)])
    rejected_rows = quarantine_df.orderBy("pos").collect()
    expected_reasons = ["no_id", "no_date", "no_section", "no_headline", "no_body"]
    assert [row.reason for row in rejected_rows] == expected_reasons
    assert [json.loads(row.raw) for row in rejected_rows] == results[1:]


def test_assigns_section_labels_in_first_seen_order(spark):
    pages_df = create_pages_df(
        spark,
        make_search_page(9, [result(1, "Law"), result(2, "Books")]),
        make_search_page(
            -4,
            [
                result(3, "Sport"),
                result(4, "Books"),
                result(5, "Sport"),
                result(6, "sport"),
            ],
        ),
    )
    expected = {"Sport": 0, "Books": 1, "sport": 2, "Law": 3}
    assert build_label_mapping(explode_page_results(pages_df)) == expected


def test_crawl_report(spark):
    pages_df = create_pages_df(
        spark,
        make_search_page(1, [result(1)] * 3, announced=3),
        make_search_page(2, [result(1)] * 2, announced=4, from_date="2018-09-30"),
        make_search_page(3, payload=""),
        make_search_page(4, payload=None, page_no=2),
        make_search_page(5, [result(1)], page_no=9, to_date="2018-2-30"),
        make_search_page(6, payload="", crawl_id=2, from_date="2018", to_date="soon"),
    )
    expected_first_crawl = (1, date(2018, 9, 30), date(2018, 11, 3), 5, 2, 4, 2, 3, 3)
    assert_rows_equal(
        crawl_report(pages_df),
        [expected_first_crawl, (2, None, None, 1, 1, None, 0, None, 0)],
    )


@pytest.fixture
def edits(spark):
    def make_edit(article_id, day, headline):
        modified_at = day and f"2018-10-{day}T00:00:00Z"
        return result(article_id, lastModified=modified_at, headline=headline)

    return create_pages_df(
        spark,
        make_search_page(
            1,
            [
                make_edit(1, 11, "newer"),
                make_edit(2, 10, "same age"),
                make_edit(3, None, "undated"),
            ],
        ),
        make_search_page(
            2,
            [
                make_edit(1, 10, "stale"),
                make_edit(4, 10, "dated"),
                make_edit(5, 10, "first fetch"),
            ],
        ),
        make_search_page(
            3,
            [
                make_edit(5, 10, "early"),
                make_edit(5, 10, "last"),
                make_edit(5, None, "undated"),
            ],
        ),
    )


def test_merge_keeps_latest_version_and_is_idempotent(spark, edits, tmp_path):
    seed_rows = [
        (1, at("2018-10-10")),
        (2, at("2018-10-10")),
        (3, None),
        (3, None),
        (4, None),
    ]
    seed_df = create_input_df(
        spark,
        "news_articles",
        [dict(article_id=n, modified_at=m) for n, m in seed_rows],
    )

    merged_df = update_archive(edits, str(tmp_path), seed_df)
    assert collect_sorted_rows(
        merged_df.select("article_id", "headline", "action")
    ) == [
        (1, "newer", "updated"),
        (2, None, "kept"),
        (3, None, "kept"),
        (4, "dated", "updated"),
        (5, "last", "inserted"),
    ]
    rerun_df = update_archive(edits, str(tmp_path), seed_df)
    assert_rows_equal(rerun_df.drop("action"), merged_df.drop("action"))
    assert_rows_equal(rerun_df.select("action").distinct(), [("kept",)])

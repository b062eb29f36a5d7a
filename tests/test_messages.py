import pytest
from pyspark.sql.functions import current_timestamp, expr

from copydesk.operators.messages import decode_messages, encode_messages
from copydesk.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.support import assert_rows_equal, at, create_input_df

ARTICLE_SCHEMA = "article_id long, label long, headline string, body_text string, published_at timestamp"


def test_decodes_valid_messages_and_flags_malformed_ones(spark):
    # Synthetic messages, including deliberately malformed ones.
    cases = {
        b"3||Hello": (3, "Hello", None),
        b"1||a||b": (1, "a||b", None),
        b"3|||x": (3, "|x", None),
        b"007||": (7, "", None),
        "2||é\n🙂\0".encode(): (2, "é\n🙂\0", None),
        b"9" * 18 + b"||x": (10**18 - 1, "x", None),
        None: (None, None, "no_value"),
        b"1||\xff": (None, None, "bad_utf8"),
        b"\xc0\x80": (None, None, "bad_utf8"),
        b"1||\xed\xa0\x80": (None, None, "bad_utf8"),
        b"": (None, None, "no_delimiter"),
        b"1|x": (None, None, "no_delimiter"),
        **{
            prefix.encode() + b"||x": (None, None, "bad_label")
            for prefix in ("", "x", "-1", "+1", " 1", "1\n", "1.0", "٣", "9" * 19)
        },
    }
    rows = [dict(message_id=n, msg_value=value) for n, value in enumerate(cases)]
    decoded_df = decode_messages(create_input_df(spark, "topic_messages", rows)).drop(
        "event_ts"
    )
    expected = [
        (n, label, text, reason, value if reason else None)
        for n, (value, (label, text, reason)) in enumerate(cases.items())
    ]
    assert_rows_equal(decoded_df, expected)


def test_articles_round_trip_through_folder_topic(spark, tmp_path):
    articles_df = spark.createDataFrame(
        [(1, 0, "a||b\n", " é🙂 ", at("2019-01-01")), (2, 32, "", "", None)],
        ARTICLE_SCHEMA,
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.send(encode_messages(articles_df))
    topic.send(encode_messages(articles_df))

    decoded_df = decode_messages(topic.read(spark))
    expected = [(at("2019-01-01"), 0, "a||b\n é🙂 "), (None, 32, "")]
    assert_rows_equal(decoded_df.select("event_ts", "label", "text"), expected * 2)
    assert decoded_df.select("message_id").distinct().count() == 4


def test_kafka_message_ids_are_unique_across_partitions(spark):
    article_df = spark.createDataFrame([(5, 2, "a", "b", None)], ARTICLE_SCHEMA)
    partition_offsets = expr(
        "inline(array(struct(0, 1L), struct(1, 0L), struct(1, 1L)))"
    )
    kafka_df = to_kafka(encode_messages(article_df)).select(
        "*",
        partition_offsets.alias("partition", "offset"),
        current_timestamp().alias("timestamp"),
    )
    messages = from_kafka(kafka_df).collect()
    assert len({message.message_id for message in messages}) == 3
    assert {(bytes(m.msg_key), bytes(m.msg_value)) for m in messages} == {
        (b"5", b"2||ab")
    }


def test_open_topic_parses_uri():
    assert open_topic("kafka://a:1,b:2/news") == KafkaTopic("a:1,b:2", "news")
    assert open_topic("hdfs:///topics/news") == FolderTopic("hdfs:///topics/news")
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")

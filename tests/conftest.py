import os

import pytest

from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.lemmas import build_inflection_map
from copydesk.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the optimizing JIT or large memory pages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_data_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, sample_data_dir):
    """Return a directory containing the full sample tables mixed with edge-case rows."""
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    write_edge_case_tables(sample_data_dir, tables_dir)
    return tables_dir


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def cleaner():
    return TextCleaner(
        stop_words={"de": ["der", "und", "für"], "en": ["the", "and", "of", "it", "s"]},
        folds={"é": "e", "ß": "ss", "’": "'"},
        lemmas=build_inflection_map(
            ["goal", "vote", "party", "mouse"], [("mice", "mouse")]
        ),
    )

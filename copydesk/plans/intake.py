"""Validate landed pages and collected messages, and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from copydesk.operators.messages import (
    decode_messages,
    rejected_messages,
    filter_valid_messages,
)
from copydesk.operators.sizing import spread
from copydesk.sinks.quarantine import ACCEPTED, QUARANTINED, status, filter_by_status
from copydesk.sinks.scratch import stage
from copydesk.sinks.tables import VersionedTable
from copydesk.sources.pages import (
    filter_valid_results,
    validate_results,
    rejected_results,
)

Transform = Callable[[DataFrame], DataFrame]


def validate_pages(pages: DataFrame, results_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined results to one table, then read back and return both sets."""
    table = VersionedTable(pages.sparkSession, results_dir)
    table.replace(validate_results(spread(pages)).select("*", status()), "status")
    stored = table.read()
    return (
        filter_valid_results(filter_by_status(stored, ACCEPTED)),
        rejected_results(filter_by_status(stored, QUARANTINED)),
    )


def stage_valid_results(
    pages: DataFrame,
    predicate: Column,
    quarantine_dir: str,
    preprocess: Transform | None = None,
) -> DataFrame:
    """Stage and return the valid results matching ``predicate``. Quarantine all rejects."""
    validated = validate_results(spread(pages))
    return filter_valid_results(
        _stage_and_quarantine(
            validated, predicate, preprocess, rejected_results, quarantine_dir
        )
    )


def stage_valid_messages(
    messages: DataFrame,
    predicate: Column,
    quarantine_dir: str,
    preprocess: Transform | None = None,
) -> DataFrame:
    """Stage and return the valid messages matching ``predicate``. Quarantine all rejects."""
    decoded = decode_messages(spread(messages))
    return filter_valid_messages(
        _stage_and_quarantine(
            decoded, predicate, preprocess, rejected_messages, quarantine_dir
        )
    )


def _stage_and_quarantine(
    validated: DataFrame,
    predicate: Column,
    preprocess: Transform | None,
    select_rejects: Transform,
    quarantine_dir: str,
) -> DataFrame:
    """Stage matching and rejected rows in a single scan, then quarantine the rejects.

    ``preprocess`` runs in the same pass, so it must not drop any rows.
    """
    filtered = validated.where(col("reason").isNotNull() | predicate)
    staged = stage(preprocess(filtered) if preprocess else filtered)
    # Rejects are sparse across partitions, so rebalance to avoid writing a small file per task.
    VersionedTable(validated.sparkSession, quarantine_dir).replace(
        select_rejects(staged).hint("rebalance")
    )
    return staged

"""Statement and archive ingestion: validate incoming files and quarantine the rejected ones."""

from pyspark.sql import DataFrame

from levybook.configuration import Configuration
from levybook.operators.digest import InboxDigest
from levybook.runtime import stage
from levybook.sinks import quarantine
from levybook.sources import archives, statements


def triage_inbox(files_df: DataFrame, config: Configuration, year: int) -> DataFrame:
    """Select the statements in an inbox by file name and validate them."""
    return statements.triage(
        statements.select_statements(files_df, config.offices, year)
    )


def aggregate_statements(
    files_df: DataFrame,
    config: Configuration,
    year: int,
    output_dir: str,
    *,
    rules: DataFrame | None = None,
    skip_deleted: bool = False,
    keep_records: bool = False,
) -> InboxDigest:
    """Aggregate an inbox's statements in a single pass and quarantine the rejected ones.

    Only districts displayed in the report are aggregated, unless ``keep_records`` is set.
    Pass ``rules`` to apply a subset of the active rules.
    """
    digest = InboxDigest(
        triage_inbox(files_df, config, year),
        rules or config.rules,
        districts=None if keep_records else config.presentation.districts,
        skip_deleted=skip_deleted,
        keep_records=keep_records,
    )
    quarantine.add(digest.refusals(), output_dir, quarantine.STATEMENTS)
    return digest


def validate_statements(
    files_df: DataFrame, config: Configuration, year: int, output_dir: str
) -> DataFrame:
    """Return the validation result for each selected statement and quarantine the rejected ones."""
    triaged_df = triage_inbox(files_df, config, year)
    results_df = stage(
        triaged_df.select(*statements.REFUSAL_COLUMNS, "status", "records", "amount")
    )
    quarantine.add(statements.refusals(results_df), output_dir, quarantine.STATEMENTS)
    return results_df


def validate_archives(
    archives_df: DataFrame, config: Configuration, output_dir: str
) -> DataFrame:
    """Return the validation result for each archive and quarantine the rejected ones."""
    results_df = stage(
        archives.triage(archives_df, config.districts_by_office).drop(
            "members", "chunk"
        )
    )
    quarantine.add(archives.refusals(results_df), output_dir, quarantine.ARCHIVES)
    return results_df

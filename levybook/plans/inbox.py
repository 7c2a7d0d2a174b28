"""Queries on raw statement files: selection, validation, contents and version comparison."""

from pyspark.sql import DataFrame, SparkSession

from levybook.configuration import Configuration
from levybook.functions.codes import parse_classification
from levybook.functions.money import to_bigint_checked
from levybook.jobs import intake
from levybook.jobs.loading import StatementLoad
from levybook.operators import file_audit, ledger, versions
from levybook.plans.dataset import INBOX_YEAR, Dataset, resolve_output_folder
from levybook.sources import dbase, statements
from levybook.sources.inbox import open_inbox


def statement_select(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Parse each inbox file name and flag whether the file is selected for the report.

    A name that does not follow the ``FT010BL1.360`` pattern yields null fields and is not selected.
    """
    data = Dataset(spark, data_dir)
    parsed_df = statements.parse_file_names(data.inbox(), data.config.offices, year)
    return parsed_df.select(
        "file_id",
        "file_name",
        "budget",
        "scope",
        "kind",
        "office",
        "bank_date",
        "selected",
    )


def statement_file_triage(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR
) -> DataFrame:
    """Validate each selected statement and quarantine the rejected ones with a rejection reason.

    ``status`` is ``accepted`` or the first failed check, in order: ``unknown_office``, ``bad_date``,
    ``bad_header``, ``truncated``, ``bad_amount``.
    """
    data = Dataset(spark, data_dir)
    validated_df = intake.validate_statements(
        data.inbox(), data.config, year, resolve_output_folder(spark, out)
    )
    return validated_df.select(
        "file_id",
        "office",
        "bank_date",
        "status",
        "records",
        to_bigint_checked("amount").alias("amount"),
    )


def statement_scan(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Decode the records of the accepted statements without persisting them."""
    return Dataset(spark, data_dir).statement_records(year)


def statement_ledger_load(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    out: str | None = None,
    year: int = INBOX_YEAR
) -> DataFrame:
    """Load the accepted statements into a ledger table with one typed row per record, and return it.

    The table is partitioned by bank date. Each file is loaded atomically and exactly once.
    """
    files_df = open_inbox(spark, inbox or data_dir, year).statement_files()
    load_job = StatementLoad(
        Configuration(spark, data_dir), resolve_output_folder(spark, out), year
    )
    return load_job.run(files_df).read().select(*statements.LEDGER_COLUMNS)


def report_dates(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """List the bank dates a run would report on, with the delivery completeness of each."""
    data = Dataset(spark, data_dir)
    return file_audit.summarize_daily_deliveries(
        statements.triage(data.selected_statements(year)), data.config.offices
    )


def ledger_union(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Union the ledger history and the inbox records without deduplicating, for reports that span both.

    Unusable history rows are retained. Inbox rows use their file ID as ``statement_id``.
    """
    data = Dataset(spark, data_dir)
    history_df = ledger.with_district(data.ledger(), data.config.offices, "left")
    inbox_df = data.statement_records(year).withColumnRenamed("file_id", "statement_id")
    return ledger.union_ledgers(
        history=history_df.withColumns(parse_classification(history_df["code"])),
        inbox=inbox_df,
    )


def refused_statement_exposure(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Sum the parseable amounts in truncated or malformed statements, which go unreported until resubmitted."""
    data = Dataset(spark, data_dir)
    return file_audit.compute_rejected_amounts(
        statements.triage(data.selected_statements(year)), data.config.rules
    )


def superseded_statement_impact(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Compute the amounts that the report still includes from statements superseded by a later version."""
    data = Dataset(spark, data_dir)
    return versions.compute_superseded_amounts(
        data.selected_statements(year), data.config.rules
    )


def statement_bad_records(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """List the malformed records in rejected statements so the office can correct and resubmit them.

    ``reason`` is ``blank`` or ``not_integer`` for an invalid amount, whose bytes are shown in hexadecimal, and
    ``cut`` for the first record missing from a truncated file.
    """
    return statements.find_bad_records(
        statements.triage(Dataset(spark, data_dir).selected_statements(year))
    )


def dbf_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dBASE header of every inbox file against the actual file size.

    ``spare_bytes`` is negative for a truncated file, and ``end_mark`` indicates whether the EOF marker is present.
    """
    return dbase.profile_headers(Dataset(spark, data_dir).inbox())


def dbf_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields declared by each inbox file: name, type, width and position in the record."""
    return dbase.build_field_catalog(Dataset(spark, data_dir).inbox())


def statement_layout_drift(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Detect schema drift by checking each office's declared field layouts against the fixed byte offsets.

    Returns one row per office and layout among the selected files. ``usual`` flags the most common layout overall.
    """
    return file_audit.detect_layout_drift(
        Dataset(spark, data_dir).selected_statements(year)
    )


def deleted_record_impact(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Compute how line totals would change if soft-deleted records, which are currently counted, were excluded.

    Returns one row per affected date, line and district, with the total both with and without those records.
    """
    data = Dataset(spark, data_dir)
    return file_audit.compute_deleted_record_impact(
        data.statement_records(year), data.config.rules
    )


def duplicate_statement_files(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Find duplicate statement files and the amounts they double count.

    Duplicates have the same date, office and budget and byte-identical content. Returns one row for each copy
    after the first received.
    """
    return versions.find_duplicate_files(
        Dataset(spark, data_dir).selected_statements(year)
    )


def statement_revision_diff(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Compute the changes per code each time an office resubmitted a statement.

    Each accepted version is compared with the previous one; an unchanged resubmission produces no rows.
    """
    return versions.diff_versions(Dataset(spark, data_dir).selected_statements(year))


def consolidated_double_count(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Compute the amounts double counted because a consolidated office's state files are loaded for every scope.

    These come from its non-consolidated state files on days when the same folder also has a consolidated file.
    """
    data = Dataset(spark, data_dir)
    return versions.compute_consolidated_double_count(
        data.selected_statements(year), data.config.rules
    )


def scope_reconciliation(
    spark: SparkSession, data_dir: str, *, year: int = INBOX_YEAR
) -> DataFrame:
    """Compare each office's consolidated and territorial statements to show the effect of its consolidation flag.

    Returns one row per folder, date, office and budget that has both, with the two totals and the number of
    accounts that differ.
    """
    data = Dataset(spark, data_dir)
    return versions.compare_scopes(
        statements.parse_file_names(data.inbox(), data.config.offices, year)
    )

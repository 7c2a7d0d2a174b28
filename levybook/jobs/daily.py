"""Daily job: publish an HTML report for each bank date in an inbox, with optional XML files and table snapshots."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.configuration import Configuration
from levybook.errors import NoStatementsError
from levybook.functions.dates import date_label, document_name, snapshot_name
from levybook.jobs import intake
from levybook.jobs.snapshots import SnapshotStore
from levybook.operators.digest import InboxDigest
from levybook.operators.layout import MAIN, filter_block
from levybook.operators.report import build_crosstab
from levybook.presentation import Presentation
from levybook.runtime import checkpoint, run_concurrently
from levybook.sinks import documents, html, xml
from levybook.sources import archives

REPORTS_FOLDER = "reports"
SNAPSHOTS_FOLDER = "snapshots"
_ALL_DISTRICTS = "all_districts"


@dataclass(frozen=True)
class RunOptions:
    """Options for the daily job.

    ``year`` is the year of the bank dates, which file names omit. ``run_date`` is displayed on the HTML pages.
    """

    year: int
    run_date: date
    write_xml: bool = False
    save_tables: bool = False
    skip_deleted: bool = False
    allow_empty_inbox: bool = False
    style: html.PageStyle = field(default_factory=html.PageStyle)


def run(
    files: DataFrame,
    archives_df: DataFrame,
    config: Configuration,
    out: str,
    options: RunOptions,
) -> DataFrame:
    """Publish a report for every bank date in the inbox, overwriting existing outputs for those dates.

    Returns a summary of inputs and outputs, with one row per date.
    """
    spark = config.spark
    config.require(
        "tax_rules", "report_subtotals", "subtotal_placements", "report_styles"
    )
    config.validate()
    digest, archive_results, styled_rows = run_concurrently(
        spark,
        lambda: intake.aggregate_statements(
            files,
            config,
            options.year,
            out,
            skip_deleted=options.skip_deleted,
            keep_records=options.save_tables,
        ),
        lambda: intake.validate_archives(archives_df, config, out),
        lambda: checkpoint(config.styled_rows),
    )
    if not options.allow_empty_inbox and digest.is_empty():
        raise NoStatementsError(
            "No file in the inbox is named like a statement that belongs in the report."
        )

    contributions = archives.compute_daily_total(archive_results)
    steps = [
        lambda: _publish_documents(
            digest, contributions, styled_rows, config.presentation, out, options
        )
    ]
    if options.save_tables:
        snapshots = SnapshotStore(
            spark, f"{out}/{SNAPSHOTS_FOLDER}", config.presentation
        )
        steps.append(lambda: snapshots.save(digest, config.layout))
    report, *_ = run_concurrently(spark, *steps)
    return _build_run_summary(digest, report, contributions, options)


def _publish_documents(
    digest: InboxDigest,
    contributions: DataFrame,
    styled_rows: DataFrame,
    presentation: Presentation,
    out: str,
    options: RunOptions,
) -> DataFrame:
    """Write the HTML and optional XML documents, and return the underlying unrounded report."""
    columns = {
        **presentation.columns,
        **presentation.district_columns,
        _ALL_DISTRICTS: presentation.districts,
    }
    report = checkpoint(
        build_crosstab(
            digest.line_totals(keep_unmatched=True), styled_rows, columns=columns
        ).drop("cells")
    )
    documents_df = html.pages(
        report, contributions, options.run_date, options.style, presentation
    )
    if options.write_xml:
        documents_df = documents_df.unionByName(
            xml.render_exchange_files(report, presentation)
        )
    documents.publish(documents_df, f"{out}/{REPORTS_FOLDER}")
    return report


def _build_run_summary(
    digest: InboxDigest,
    report: DataFrame,
    contributions: DataFrame,
    options: RunOptions,
) -> DataFrame:
    bank_date = F.col("bank_date")
    first_total = options.style.figure(F.col(_ALL_DISTRICTS)).alias("first_total")
    first_rows = (
        filter_block(report, MAIN)
        .filter(F.col("row_no") == 1)
        .select("bank_date", first_total)
    )
    return (
        digest.dates()
        .join(first_rows, "bank_date", "left")
        .join(contributions.select("bank_date", "amount"), "bank_date", "left")
        .select(
            "bank_date",
            "files",
            "records",
            "first_file",
            document_name(bank_date, "html").alias("html_name"),
            F.when(F.lit(options.write_xml), document_name(bank_date, "xml")).alias(
                "xml_name"
            ),
            F.when(F.lit(options.save_tables), snapshot_name(bank_date)).alias(
                "snapshot_name"
            ),
            date_label(bank_date).alias("date_label"),
            "first_total",
            options.style.contribution(F.col("amount")).alias("contribution_text"),
        )
    )

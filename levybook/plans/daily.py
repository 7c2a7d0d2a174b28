"""Daily reports built directly from the inbox."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.configuration import Configuration
from levybook.jobs import daily, intake
from levybook.jobs.snapshots import SnapshotStore
from levybook.operators.digest import InboxDigest
from levybook.operators.layout import (
    FOOTER,
    MAIN,
    build_detail_rows,
    filter_block,
    filter_to_block_lines,
)
from levybook.operators.report import ReportColumns, build_crosstab, round_to_units
from levybook.plans.dataset import INBOX_YEAR, Dataset, resolve_output_folder
from levybook.presentation import Presentation
from levybook.runtime import checkpoint, collect_config_rows, run_concurrently
from levybook.sinks import documents, html, xml
from levybook.sources import archives, statements
from levybook.sources.inbox import open_inbox

RUN_DATE = date(2025, 2, 3)


def _build_exact_report(
    data: Dataset,
    rows: DataFrame,
    columns: ReportColumns,
    year: int,
    out: str,
    rules: DataFrame | None = None,
) -> DataFrame:
    digest, rows = run_concurrently(
        data.spark,
        lambda: intake.aggregate_statements(
            data.inbox(), data.config, year, out, rules=rules
        ),
        lambda: checkpoint(rows),
    )
    return build_crosstab(
        digest.line_totals(keep_unmatched=True), rows, columns=columns
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    out: str | None = None,
    year: int = INBOX_YEAR,
    run_date: date = RUN_DATE,
    mark: str = "'",
    write_xml: bool = True,
    save_tables: bool = True,
) -> DataFrame:
    """Publish the HTML page, XML file and snapshot tables for each bank date, and return a summary of the outputs.

    ``mark`` is the thousands separator; an invalid value falls back to an apostrophe.
    """
    inbox_source = open_inbox(spark, inbox or data_dir, year)
    files_df = inbox_source.statement_files()
    archives_df = inbox_source.contribution_archives()
    options = daily.RunOptions(
        year, run_date, write_xml, save_tables, style=html.PageStyle(mark)
    )
    return daily.run(
        files_df,
        archives_df,
        Configuration(spark, data_dir),
        resolve_output_folder(spark, out),
        options,
    )


def daily_revenue_report(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    out: str | None = None,
    year: int = INBOX_YEAR,
) -> DataFrame:
    """Build the daily revenue report from the raw statements, with subtotals and styles, in whole units.

    Every date with an accepted statement gets all main rows, with missing amounts filled with 0. Rejected
    statements are quarantined. ``config`` overrides the configuration folder.
    """
    data = Dataset(spark, data_dir, config)
    data.config.validate()
    columns = data.config.columns
    report_df = _build_exact_report(
        data,
        filter_block(data.config.styled_rows, MAIN),
        columns,
        year,
        resolve_output_folder(spark, out),
    )
    return round_to_units(report_df, columns).select(
        "bank_date", "row_no", "name", "style", *columns
    )


def daily_footer_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR,
) -> DataFrame:
    """Build the daily report footer: informational lines that reweight amounts from the main report.

    It has the same dates and district columns as the main report, but no subtotals or styles.
    """
    data = Dataset(spark, data_dir)
    layout_df = data.config.layout
    columns = data.config.columns
    footer_rows_df = filter_block(build_detail_rows(layout_df), FOOTER)
    footer_rules_df = filter_to_block_lines(data.config.rules, layout_df, FOOTER)
    report_df = _build_exact_report(
        data,
        footer_rows_df,
        columns,
        year,
        resolve_output_folder(spark, out),
        footer_rules_df,
    )
    row_no = (F.col("line_position") + 1).alias("row_no")
    return round_to_units(report_df, columns).select(
        "bank_date", row_no, "line_code", "name", *columns
    )


def contribution_daily_total(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    out: str | None = None,
    year: int = INBOX_YEAR,
) -> DataFrame:
    """Compute the daily social contribution total, shown below the report, from the raw archives.

    Returns one row per date with an archive. Rejected archives are excluded from the total and quarantined.
    """
    archives_df = open_inbox(spark, inbox or data_dir, year).contribution_archives()
    return archives.compute_daily_total(
        intake.validate_archives(
            archives_df,
            Configuration(spark, data_dir),
            resolve_output_folder(spark, out),
        )
    )


def html_report_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish one HTML page per bank date, then read the pages back and return their contents.

    Returns one row for each main table, footer and contribution row of a page, with values as displayed.
    """
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    daily.run(
        data.inbox(),
        data.archives(),
        data.config,
        out,
        daily.RunOptions(year, run_date, allow_empty_inbox=True),
    )
    return html.read_pages(spark, f"{out}/{daily.REPORTS_FOLDER}", data.config.columns)


def xml_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR,
) -> DataFrame:
    """Export one XML exchange file per bank date, then read the files back and return their contents.

    Returns one row per main report row, in exact minor units. The files are encoded as windows-1251.
    """
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    reports_dir = f"{out}/{daily.REPORTS_FOLDER}"
    presentation = data.config.presentation
    report_df = _build_exact_report(
        data, data.config.report_rows, presentation.district_columns, year, out
    )
    documents.publish(xml.render_exchange_files(report_df, presentation), reports_dir)
    return xml.read_exchange_files(spark, reports_dir, presentation)


def configured_column_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR,
    run_date: date = RUN_DATE,
    caption: str = "Внески & dues",
) -> DataFrame:
    """Publish HTML pages and XML files with one column per district group, and return all values written.

    ``caption`` is the label for the contribution. Pages show whole units under the group names; XML files
    contain exact minor units for each district that belongs to a group.
    """
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    labels = {**data.config.presentation.wording, "contribution": caption}
    presentation = Presentation.of_groups(
        collect_config_rows(data.config.table("district_groups")), labels
    )
    options = daily.RunOptions(year, run_date, write_xml=True, allow_empty_inbox=True)
    daily.run(
        data.inbox(),
        data.archives(),
        Configuration(spark, data_dir, presentation),
        out,
        options,
    )
    reports_dir = f"{out}/{daily.REPORTS_FOLDER}"
    return html.read_figures(spark, reports_dir).unionByName(
        xml.read_figures(spark, reports_dir, presentation)
    )


def daily_snapshot_save(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR,
) -> DataFrame:
    """Snapshot each date's ledger and totals, save the latest date again, and summarize the stored tables.

    Returns five rows per date, one per snapshot table. Saving is idempotent, so the second save must leave
    every table unchanged.
    """
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    config = data.config
    snapshot_store = SnapshotStore(
        spark, f"{out}/{daily.SNAPSHOTS_FOLDER}", data.config.presentation
    )
    saved_dates = snapshot_store.save(
        intake.aggregate_statements(data.inbox(), config, year, out, keep_records=True),
        config.layout,
    )
    if saved_dates:
        latest_statements_df = statements.triage(
            data.selected_statements(year).filter(
                F.col("bank_date") == F.lit(max(saved_dates))
            )
        )
        snapshot_store.save(
            InboxDigest(latest_statements_df, config.rules, keep_records=True),
            config.layout,
        )
    return snapshot_store.summary()

"""Report configuration: offices, rules, layout, subtotals, styles, district groups and presentation."""

from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook import files
from levybook.errors import ConfigurationError
from levybook.operators import layout, rules
from levybook.operators.report import ReportColumns
from levybook.presentation import Presentation
from levybook.runtime import collect_config_rows
from levybook.sources.tables import PRESENTATION_SCHEMAS, read_table, table_path

TABLES = (
    "offices",
    "tax_rules",
    "draft_rules",
    "report_layout",
    "report_subtotals",
    "subtotal_placements",
    "report_styles",
    "district_groups",
    *PRESENTATION_SCHEMAS,
)
_MAX_DUPLICATES_REPORTED = 20


def import_marker(folder: str, number: int) -> str:
    """Return the path of the marker file that points to the table directory for import version ``number``."""
    return f"{folder}/imports/{number:06d}.txt"


def get_latest_import_version(spark: SparkSession, folder: str) -> int:
    return files.find_latest_version(spark, partial(import_marker, folder))


class Configuration:
    """Lazily loaded configuration tables from ``folder``, or from its latest import if there is one.

    If given, ``presentation`` overrides the configured presentation.
    """

    def __init__(
        self, spark: SparkSession, folder: str, presentation: Presentation | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._presentation = presentation
        version = get_latest_import_version(spark, folder)
        self._tables = (
            f"{folder}/{files.read_text(spark, import_marker(folder, version))}"
            if version
            else folder
        )

    def has(self, name: str) -> bool:
        return files.exists(self.spark, table_path(self._tables, name))

    def require(self, *names: str) -> None:
        """Raise ``ConfigurationError`` if any of the named tables is missing."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise ConfigurationError(
                f"The configuration in {self.folder} lacks {', '.join(missing)}."
            )

    def table(self, name: str) -> DataFrame:
        self.require(name)
        return read_table(self.spark, self._tables, name)

    @cached_property
    def presentation(self) -> Presentation:
        """The columns, headings and wording shared by all reports."""
        tables = (
            collect_config_rows(self.table(name)) if self.has(name) else []
            for name in PRESENTATION_SCHEMAS
        )
        return self._presentation or Presentation.of_tables(*tables)

    @property
    def columns(self) -> ReportColumns:
        return self.presentation.columns

    @cached_property
    def offices(self) -> DataFrame:
        return self.table("offices")

    @cached_property
    def districts_by_office(self) -> dict[str, int]:
        """Office-to-district lookup, which lets tasks skip decompressing archive entries for other offices."""
        return {row.office: row.district for row in collect_config_rows(self.offices)}

    @cached_property
    def rules(self) -> DataFrame:
        """The active rules, flattened to one row per clause."""
        return rules.flatten(self.table("tax_rules"))

    @cached_property
    def layout(self) -> DataFrame:
        return self.table("report_layout")

    @cached_property
    def main_rules(self) -> DataFrame:
        """The rules that map to a line of the main report."""
        return layout.filter_to_block_lines(self.rules, self.layout, layout.MAIN)

    @cached_property
    def subtotals(self) -> DataFrame:
        """All subtotals with their line codes, including subtotals without a placement."""
        return layout.build_subtotal_rows(self.table("report_subtotals"), self.layout)

    @cached_property
    def report_rows(self) -> DataFrame:
        """The display rows of both report blocks."""
        return layout.report_rows(
            self.layout,
            self.table("report_subtotals"),
            self.table("subtotal_placements"),
        )

    @cached_property
    def styled_rows(self) -> DataFrame:
        """The display rows of both report blocks, with their styles."""
        return layout.with_styles(self.report_rows, self.table("report_styles"))

    def validate(self) -> None:
        """Reject duplicate keys, which would double-count amounts or make the row order nondeterministic."""
        validate_unique_keys(self.offices, self.layout, self.folder)


def validate_unique_keys(
    offices: DataFrame, layout_df: DataFrame, config_path: str
) -> None:
    """Check that offices, line codes and line numbers within each block are unique.

    Raises ``ConfigurationError`` listing the first duplicate keys.
    """
    key_dfs = [
        offices.select(F.format_string("office %s", "office").alias("key")),
        layout_df.select(F.format_string("line code %s", "line_code").alias("key")),
        layout_df.select(
            F.format_string("line number %s of block %s", "line_no", "block").alias(
                "key"
            )
        ),
    ]
    duplicates_df = (
        reduce(DataFrame.union, key_dfs).groupBy("key").count().filter("count > 1")
    )
    reported_keys = [
        row.key for row in duplicates_df.orderBy("key").take(_MAX_DUPLICATES_REPORTED)
    ]
    if reported_keys:
        omitted_count = duplicates_df.count() - len(reported_keys)
        key_summary = ", ".join(reported_keys) + (
            f" and {omitted_count} more" if omitted_count else ""
        )
        raise ConfigurationError(
            f"The configuration in {config_path} repeats {key_summary}."
        )

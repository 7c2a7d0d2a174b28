"""Incremental loads that keep a table in sync with source files as they are added, overwritten or withdrawn.

A manifest lists every file with a content digest. Each run appends its entries under a new run number, and they
take effect only once the table commits that number. A file's records and its entry therefore change atomically.
"""

from abc import ABC, abstractmethod
from hashlib import sha256
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levybook.configuration import Configuration
from levybook.functions.money import or_zero
from levybook.runtime import (
    checkpoint,
    collect_distinct_dates,
    prepare_lookup,
    stage,
    run_concurrently,
)
from levybook.sinks import quarantine
from levybook.sinks.stored_table import StoredTable
from levybook.sources import archives, statements
from levybook.sources.folders import needs_content_read, with_content
from levybook.sources.statements import is_accepted
from levybook.sources.tables import SCHEMAS

LEDGER, CONTRIBUTIONS = "ledger", "contributions"
_WITHDRAWN = "withdrawn"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger history from plain Parquet or from the table maintained by :class:`StatementLoad`."""
    schema = SCHEMAS["ledger_records"]
    table = StoredTable(spark, path)
    if table.version:
        return table.read().select(*StructType.fromDDL(schema).names)
    return spark.read.schema(schema).parquet(path)


class IncrementalLoad(ABC):
    """Base class for loading ``<out>/<name>``, partitioned by bank date, with a manifest and a quarantine table."""

    name: ClassVar[str]
    kind: ClassVar[str]
    # File metadata columns, starting with the file id.
    described_by: ClassVar[tuple[str, ...]]

    def __init__(self, config: Configuration, out: str):
        self.config, self._id = config, self.described_by[0]
        self.table = StoredTable(config.spark, f"{out}/{self.name}", "bank_date")
        self.refused = quarantine.table(config.spark, out, self.kind)
        self._manifest = StoredTable(config.spark, f"{out}/manifests/{self.name}")
        self._key = [self._id, "date_key"]

    @abstractmethod
    def _context(self, files_df: DataFrame) -> Column:
        """Return the inputs other than content that determine a file's records. A change triggers a reload."""

    @abstractmethod
    def _triage(self, content_df: DataFrame, is_plain_files: bool) -> DataFrame:
        """Validate the files, adding ``status`` and replacing their content with what :meth:`_records` needs."""

    @abstractmethod
    def _records(self, triaged_df: DataFrame) -> DataFrame:
        """Extract the records to store from the accepted files."""

    def files(self) -> DataFrame:
        """Return the files as of the last committed run, with their ``status`` and SHA-256 content ``digest``."""
        uncommitted_runs = [
            run
            for run in range(1, self._manifest.version + 1)
            if not self.table.has_batch(run)
        ]
        return self._current(
            self._manifest.read().filter(~F.col("run_no").isin(uncommitted_runs))
        )

    def _current(self, entries_df: DataFrame) -> DataFrame:
        latest_df = entries_df.groupBy(*self._key).agg(
            F.max_by(F.struct("*"), "run_no").alias("entry")
        )
        return latest_df.select("entry.*").filter(F.col("status") != _WITHDRAWN)

    def run(self, files_df: DataFrame, *, withdraw: bool = False) -> StoredTable:
        """Load new files, replace the records of changed files, and return the table.

        ``withdraw`` also deletes the records of files that are missing from the source. After the run, the
        quarantine holds exactly the currently rejected files. A plain file is read only if its size or
        modification time has changed, and a run that detects no changes writes nothing.
        """
        is_plain_files = needs_content_read(files_df)
        run_no = self._manifest.version + 1
        manifest_df = checkpoint(self.files()) if self.table.version else None
        content_df = with_content(self._due(files_df, manifest_df)).withColumn(
            "digest", F.sha2("content", 256)
        )
        triaged_df = stage(
            self._triage(content_df, is_plain_files)
            .withColumns(
                {
                    "date_key": _date_partition_key(),
                    "changed": ~_matches_earlier_entry("digest", "context"),
                    "run_no": F.lit(run_no),
                }
            )
            .drop("earlier")
        )
        manifest_columns = [
            *self.described_by,
            "date_key",
            "status",
            "stamp",
            "digest",
            "context",
            "run_no",
        ]
        entries_df = triaged_df.dropna(subset="status").select(*manifest_columns)
        records_df = self._records(triaged_df.filter("changed"))
        dates = set()
        current_df = entries_df

        if manifest_df is not None:
            outdated_df = checkpoint(
                self._outdated(manifest_df, triaged_df, files_df if withdraw else None)
            )
            if (
                self.table.has_batch(run_no - 1)
                and entries_df.isEmpty()
                and outdated_df.isEmpty()
            ):
                return self.table
            tombstones_df = outdated_df.join(
                entries_df, self._key, "left_anti"
            ).withColumn("status", F.lit(_WITHDRAWN))
            entries_df = entries_df.unionByName(
                tombstones_df.withColumn("run_no", F.lit(run_no))
            )
            dates = collect_distinct_dates(outdated_df.filter(is_accepted()))
            current_df = self._current(manifest_df.unionByName(entries_df))
            replaced_keys_df = prepare_lookup(outdated_df.select(self._id, "bank_date"))
            records_df = records_df.unionByName(
                self.table.read(dates).join(
                    replaced_keys_df, replaced_keys_df.columns, "left_anti"
                )
            )

        rejected_df = current_df.filter(~is_accepted()).select(
            *self.described_by, F.col("status").alias("reason")
        )
        run_concurrently(
            self.config.spark,
            lambda: self._manifest.append(entries_df),
            lambda: self.refused.overwrite(rejected_df),
        )
        self.table.replace(records_df, dates, run_no)
        return self.table

    def _due(self, files_df: DataFrame, manifest_df: DataFrame | None) -> DataFrame:
        """Return the files that may have changed, each with the ``earlier`` manifest entries for its id."""
        metadata_fingerprint = F.concat_ws(
            ":", "location.size", "location.modified_micros"
        )
        fingerprint = (
            metadata_fingerprint
            if needs_content_read(files_df)
            else F.sha2("content", 256)
        )
        fingerprinted_df = files_df.withColumns(
            {"stamp": fingerprint, "context": self._context(files_df)}
        )
        if manifest_df is None:
            null_entries = F.lit(None).cast(
                "array<struct<bank_date date, stamp string, digest string, context string>>"
            )
            return fingerprinted_df.withColumn("earlier", null_entries)
        earlier_entries = F.collect_list(
            F.struct("bank_date", "stamp", "digest", "context")
        ).alias("earlier")
        joined_df = fingerprinted_df.join(
            manifest_df.groupBy(self._id).agg(earlier_entries), self._id, "left"
        )
        return fingerprinted_df.join(
            prepare_lookup(
                joined_df.filter(~_matches_earlier_entry("stamp", "context")).select(
                    self._id, "earlier"
                )
            ),
            self._id,
        )

    def _outdated(
        self,
        manifest_df: DataFrame,
        triaged_df: DataFrame,
        present_df: DataFrame | None,
    ) -> DataFrame:
        """Return the entries superseded by changed files, plus those missing from ``present_df`` if it is given.

        A file with the same name but different content and a different date is a new delivery and replaces nothing.
        """
        changed_df = (
            triaged_df.filter("changed")
            .dropna(subset="status")
            .select(F.struct(*self._key, "digest").alias("new"))
        )
        same_id, same_date, same_content = (
            F.col(name) == F.col("new")[name] for name in (*self._key, "digest")
        )
        outdated_df = manifest_df.join(
            changed_df,
            same_id & (same_date | same_content | F.col("bank_date").isNull()),
            "left_semi",
        )
        if present_df is None:
            return outdated_df
        return outdated_df.unionByName(
            manifest_df.join(present_df.select(self._id), self._id, "left_anti")
        )


def _date_partition_key() -> Column:
    return F.coalesce(F.col("bank_date").cast("string"), F.lit(""))


def _matches_earlier_entry(*columns: str) -> Column:
    """Check whether any of a file's ``earlier`` manifest entries matches it on the given columns."""
    has_match = F.exists(
        "earlier",
        lambda entry: F.array(*(entry[name] for name in columns)) == F.array(*columns),
    )
    return F.coalesce(has_match, F.lit(False))


class StatementLoad(IncrementalLoad):
    """Load the records of accepted statements into a table that history queries can use as their ledger."""

    name, kind, described_by = LEDGER, quarantine.STATEMENTS, statements.REFUSAL_COLUMNS

    def __init__(self, config: Configuration, out: str, year: int):
        super().__init__(config, out)
        self._year = year

    def run(self, files_df: DataFrame, *, withdraw: bool = False) -> StoredTable:
        return super().run(
            statements.select_statements(files_df, self.config.offices, self._year),
            withdraw=withdraw,
        )

    def holdings(self) -> DataFrame:
        """Return each file's path, ``status`` and ``digest``, with its stored ``records`` count and ``amount``."""
        aggregates = F.count("*").alias("records"), F.sum("amount").alias("amount")
        file_totals_df = self.files().join(
            self.table.read().groupBy("file_id").agg(*aggregates), "file_id", "left"
        )
        return file_totals_df.select(
            "folder", "file_name", "status", "digest", "records", "amount"
        )

    def _context(self, files_df: DataFrame) -> Column:
        return F.format_string("%s %s", _date_partition_key(), "district")

    def _triage(self, content_df: DataFrame, is_plain_files: bool) -> DataFrame:
        return statements.triage(content_df).drop("amount")

    def _records(self, triaged_df: DataFrame) -> DataFrame:
        records_df = statements.records(
            triaged_df, (*statements.LEDGER_COLUMNS, "code", "received_at")
        )
        return records_df.withColumn("statement_id", F.col("file_id"))


def compare_holdings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two :meth:`StatementLoad.holdings` results by path, with the old and new record counts and amounts."""
    column_renames = {name: f"old_{name}" for name in ("digest", "records", "amount")}
    change_type = (
        F.when(F.col("old_digest").isNull(), "added")
        .when(F.col("digest").isNull(), _WITHDRAWN)
        .when(F.col("digest") == F.col("old_digest"), "unchanged")
        .otherwise("changed")
    )
    joined_df = (
        before_df.drop("status")
        .withColumnsRenamed(column_renames)
        .join(after_df, ["folder", "file_name"], "full")
    )
    measures = [
        or_zero(name).alias(name)
        for name in ("old_records", "old_amount", "records", "amount")
    ]
    return joined_df.select(
        "folder", "file_name", change_type.alias("change"), "status", *measures
    )


class ContributionLoad(IncrementalLoad):
    """Load the payments of accepted archives. A plain file keeps the date under which it was first loaded."""

    name, kind, described_by = (
        CONTRIBUTIONS,
        quarantine.ARCHIVES,
        archives.REJECTION_COLUMNS,
    )

    def _context(self, files_df: DataFrame) -> Column:
        offices_hash = sha256(
            repr(sorted(self.config.districts_by_office.items())).encode()
        ).hexdigest()
        return F.format_string(
            f"%s {offices_hash}",
            (
                F.col("bank_date").isNull()
                if needs_content_read(files_df)
                else _date_partition_key()
            ),
        )

    def _triage(self, content_df: DataFrame, is_plain_files: bool) -> DataFrame:
        if is_plain_files:
            first_match = F.get(
                F.filter("earlier", lambda entry: entry["digest"] == F.col("digest")), 0
            )
            content_df = content_df.withColumn(
                "bank_date", F.coalesce(first_match["bank_date"], "bank_date")
            )
        return archives.triage(
            content_df, self.config.districts_by_office, with_payments=True
        )

    def _records(self, triaged_df: DataFrame) -> DataFrame:
        return archives.extract_payments(triaged_df, self.config.offices)

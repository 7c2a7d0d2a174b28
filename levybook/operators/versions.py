"""Statements received more than once: as duplicates, as corrections or in both scopes.

Files are linked by id only. Their records are decoded afterwards, in the partitions that hold the files,
so even a statement with very many versions does not concentrate its records in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levybook.functions import codes
from levybook.functions.money import to_bigint_checked, total
from levybook.operators.file_audit import compute_line_values
from levybook.runtime import checkpoint, prepare_lookup, stage
from levybook.sources.statements import is_accepted, records, triage

# Files with the same key are versions of one statement, sorted by VERSION_ORDER. They share a folder and
# their names differ mainly in the sequence number, so the version count does not grow with inbox size.
STATEMENT_KEY = ("folder", "bank_date", "office", "budget", "scope")
VERSION_ORDER = ("received_at", "file_name", "file_id")


def find_duplicate_files(selected_files: DataFrame) -> DataFrame:
    """Return accepted files that exactly duplicate an earlier one. Shuffles a SHA-256 digest, not the content."""
    dedup_key = ["bank_date", "office", "budget", "digest"]
    accepted_files = triage(
        selected_files.withColumn("digest", F.sha2("content", 256))
    ).filter(is_accepted())
    files = stage(
        accepted_files.select("file_id", "received_at", *dedup_key, "records", "amount")
    )
    originals = prepare_lookup(
        files.groupBy(*dedup_key)
        .agg(
            F.min(F.struct("received_at", "file_id"))["file_id"].alias("original_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        files.join(originals, dedup_key)
        .filter(F.col("file_id") != F.col("original_id"))
        .select(
            "file_id",
            "original_id",
            "bank_date",
            "office",
            "budget",
            "records",
            "amount",
        )
        .withColumn("amount", to_bigint_checked("amount"))
    )


def get_latest_versions(triaged_files: DataFrame) -> DataFrame:
    """Return the latest accepted file for each statement. Spark drops older versions before the shuffle."""
    newest_first = Window.partitionBy(*STATEMENT_KEY).orderBy(
        *[F.desc(name) for name in VERSION_ORDER]
    )
    ranked = triaged_files.filter(is_accepted()).withColumn(
        "age", F.row_number().over(newest_first)
    )
    return ranked.filter(F.col("age") == 1).drop("age")


def _link_adjacent_versions(selected_files: DataFrame) -> DataFrame:
    """Return the triaged, accepted files that have other accepted versions, with ``previous_id`` and ``next_id``."""
    version_window = Window.partitionBy(*STATEMENT_KEY).orderBy(*VERSION_ORDER)
    adjacent_ids = {
        "previous_id": F.lag("file_id").over(version_window),
        "next_id": F.lead("file_id").over(version_window),
    }
    links = (
        triage(selected_files)
        .filter(is_accepted())
        .withColumns(adjacent_ids)
        .select("file_id", *adjacent_ids)
    )
    return triage(
        selected_files.join(
            prepare_lookup(links.dropna(how="all", subset=list(adjacent_ids))),
            "file_id",
        )
    )


def diff_versions(selected_files: DataFrame) -> DataFrame:
    """Diff each accepted version of a statement against the previous one, per section and code."""
    group_cols = ["section", "code", "previous_id", "bank_date", "office"]
    decoded = records(
        _link_adjacent_versions(selected_files),
        ["file_id", "next_id", *group_cols, "amount"],
    )
    # Each record is on the new side of one diff and on the old side of the next.
    null_amount = F.lit(None).cast("long")
    diff_sides = F.stack(
        F.lit(2),
        "file_id",
        "previous_id",
        null_amount,
        "amount",
        "next_id",
        "file_id",
        "amount",
        null_amount,
    )
    old, new = F.sum("old"), F.sum("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        decoded.select(
            "section",
            "code",
            "bank_date",
            "office",
            diff_sides.alias("file_id", "previous_id", "old", "new"),
        )
        .dropna(subset=["file_id", "previous_id"])
        .groupBy("file_id", *group_cols)
        .agg(
            change_type.alias("change"),
            old.alias("old_amount"),
            new.alias("new_amount"),
        )
        .dropna(subset="change")
    )


def compute_superseded_amounts(
    selected_files: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute the amounts in accepted statements that were superseded by a later accepted version."""
    return compute_line_values(
        records(_link_adjacent_versions(selected_files).dropna(subset="next_id")),
        rules,
        "excess",
    )


def _is_consolidated() -> Column:
    return F.col("scope") == codes.CONSOLIDATED_SCOPE


def compare_scopes(parsed_files: DataFrame) -> DataFrame:
    """Compare the latest consolidated and territorial statements wherever an office sent both."""
    pair_key = [name for name in STATEMENT_KEY if name != "scope"]
    scopes = [codes.CONSOLIDATED_SCOPE, codes.TERRITORIAL_SCOPE]
    candidates = parsed_files.filter(
        (F.col("kind") == codes.STATEMENT_KIND) & F.col("scope").isin(scopes)
    )
    paired_files = checkpoint(
        get_latest_versions(triage(candidates))
        .withColumn("scopes", F.count("*").over(Window.partitionBy(*pair_key)))
        .filter(F.col("scopes") == len(scopes))
        .select("file_id", *STATEMENT_KEY)
    )
    files = candidates.join(prepare_lookup(paired_files.select("file_id")), "file_id")
    decoded = records(triage(files), [*STATEMENT_KEY, "section", "code", "amount"])
    return (
        # Union in one row per file so that a pair of empty files still produces a result row.
        decoded.unionByName(paired_files.drop("file_id"), allowMissingColumns=True)
        .groupBy(*pair_key, "section", "code")
        .agg(
            total("amount", _is_consolidated()).alias("one"),
            total("amount", ~_is_consolidated()).alias("other"),
        )
        .groupBy(*pair_key)
        .agg(
            F.sum("one").alias("consolidated_amount"),
            F.sum("other").alias("territorial_amount"),
            F.count_if(F.col("one") != F.col("other")).alias("differing"),
        )
    )


def compute_consolidated_double_count(
    selected_files: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute the amounts double-counted because a consolidated office's state budget files load in every scope."""
    join_key = ["folder", "bank_date", "office"]
    state_files = selected_files.filter(
        F.col("consolidated") & (F.col("budget") == codes.STATE_BUDGET)
    )
    consolidated_keys = prepare_lookup(
        triage(state_files.filter(_is_consolidated()))
        .filter(is_accepted())
        .select(*join_key)
        .distinct()
    )
    redundant_files = triage(
        state_files.filter(~_is_consolidated()).join(
            consolidated_keys, join_key, "left_semi"
        )
    )
    return compute_line_values(records(redundant_files), rules, "excess")

"""Allocation of ledger rows to report lines by weighted wildcard rules.

A rule is one clause of the rule file. Rules are additive: a row contributes to every rule it matches,
not only the first. All rules are applied in one join, so the ledger is read once for any number of rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levybook.functions.codes import parse_classification
from levybook.functions.money import apply_weight
from levybook.operators.prefix_sum import with_running_sum
from levybook.runtime import broadcast_if_small, spread

REQUIRED_FIELDS = ("budget", "chapter")
OPTIONAL_FIELDS = ("section", "paragraph", "article", "district")
MATCH_FIELDS = (*REQUIRED_FIELDS, *OPTIONAL_FIELDS)
RULE_KEY = ("entry_no", "clause_no")
# Rows with the same values in these columns match the same rules.
ACCOUNT = ("district", "budget", "section", "code")


def explode_clauses(entries: DataFrame) -> DataFrame:
    """Explode a nested rule file into one row per non-null clause, numbered from 1 within its entry."""
    return (
        entries.select(
            "entry_no", "line_code", F.posexplode("clauses").alias("position", "clause")
        )
        .filter(F.col("clause").isNotNull())
        .select(
            "entry_no",
            (F.col("position") + 1).alias("clause_no"),
            "line_code",
            "clause.*",
        )
    )


def flatten(entries: DataFrame) -> DataFrame:
    """Flatten a rule file into one rule per clause that has a target line. Missing weights default to 1."""
    clauses = explode_clauses(entries.filter(F.col("line_code").isNotNull()))
    return clauses.withColumn("coef", F.coalesce("coef", F.lit(1).cast("decimal(9,6)")))


def with_rule_id(rules: DataFrame) -> DataFrame:
    """Add ``rule_id``, the rule's position in the whole file, as the first column."""
    clause_counts = rules.groupBy("entry_no").agg(F.count("*").alias("clauses"))
    offsets = with_running_sum(clause_counts, [], ["entry_no"], "clauses").selectExpr(
        "entry_no", "running - clauses AS before"
    )
    position_in_entry = F.row_number().over(
        Window.partitionBy("entry_no").orderBy("clause_no")
    )
    rule_id = (F.col("before") + position_in_entry).cast("int").alias("rule_id")
    return rules.join(offsets, "entry_no").select(rule_id, *rules.columns)


def match(rows: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows to their matching rules. A null optional field in a rule acts as a wildcard.

    ``how`` is a Spark join type: ``left`` keeps unmatched rows and ``left_anti`` keeps only those.
    """
    rule_cols = {field: f"rule_{field}" for field in MATCH_FIELDS}
    conditions = [
        F.col(field) == F.col(rule_cols[field]) for field in REQUIRED_FIELDS
    ] + [
        F.col(rule_cols[field]).isNull() | (F.col(field) == F.col(rule_cols[field]))
        for field in OPTIONAL_FIELDS
    ]
    joined = rows.join(
        broadcast_if_small(rules.withColumnsRenamed(rule_cols)), conditions, how
    )
    return joined.drop(*rule_cols.values())


def weighted_amount() -> Column:
    """Return a matched amount's weighted contribution to its rule's line."""
    return apply_weight(F.col("amount"), F.col("coef"))


def filter_by_rule(
    rows: DataFrame,
    *,
    budget: int,
    chapter: str,
    section: str | None = None,
    paragraph: str | None = None,
    article: str | None = None,
    district: int | None = None,
) -> DataFrame:
    """Return the rows that match a single ad hoc rule."""
    for field, value in zip(
        MATCH_FIELDS, (budget, chapter, section, paragraph, article, district)
    ):
        if value is not None or field in REQUIRED_FIELDS:
            rows = rows.filter(F.col(field) == value)
    # Implied by the filters above, but this predicate can be pushed down to skip Parquet row groups.
    return rows.filter(F.col("code").startswith(chapter + (paragraph or "")))


def accounts(rows: DataFrame, by: Sequence[str] = (), **measures: Column) -> DataFrame:
    """Aggregate ``records``, ``amount`` and any extra ``measures`` per account and ``by`` group.

    All rows of an account match the same rules, so these aggregates can be matched instead. The ledger
    then needs only one integer aggregation, combined map-side before the shuffle, and the cost of the
    join and the decimal arithmetic does not grow with ledger size.
    """
    measures = {"records": F.count("*"), "amount": F.sum("amount"), **measures}
    keys = dict.fromkeys([*by, *ACCOUNT])
    account_totals = rows.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return account_totals.withColumns(parse_classification(F.col("code")))


def rule_totals(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each rule's totals per date and district. Rules with no matches are omitted."""
    return (
        match(rows.withColumns(parse_classification(F.col("code"))), rules)
        .groupBy("bank_date", *RULE_KEY, "district", "line_code", "coef")
        .agg(F.count("*").alias("records"), F.sum("amount").alias("amount"))
        .withColumn("value", weighted_amount())
        .drop("coef")
    )


def line_totals(
    rows: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = ("bank_date", "line_code", "district"),
    *,
    keep_unmatched: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Compute the exact weighted ``value`` per ``by`` group. ``by`` may name columns of ``rows`` or ``rules``.

    Rows are matched map-side and summed as integers per weight, so the shuffle does not grow with the
    number of codes. ``keep_unmatched`` keeps unmatched groups, with a null line and value, to show which
    dates have any data. ``spread_by`` repartitions the result by one of the ``by`` columns.
    """
    matches = match(
        rows.withColumns(parse_classification(F.col("code"))),
        rules,
        "left" if keep_unmatched else "inner",
    )
    sums = matches.groupBy(*by, "coef").agg(F.sum("amount").alias("amount"))
    return (
        (spread(sums, spread_by) if spread_by else sums)
        .groupBy(*by)
        .agg(F.sum(weighted_amount()).alias("value"))
    )

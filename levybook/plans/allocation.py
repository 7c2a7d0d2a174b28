"""Queries that apply the allocation rules to the ledger history: matches, totals and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.money import apply_weight
from levybook.operators import coverage, ledger, rules
from levybook.plans.dataset import Dataset


def rule_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int = 0,
    chapter: str = "4130",
    section: str | None = None,
    paragraph: str | None = "07",
    article: str | None = None,
    district: int | None = None,
) -> DataFrame:
    """Return the ledger rows that match a single ad hoc rule.

    A field set to ``None`` acts as a wildcard. Rows are not deduplicated.
    """
    ledger_df = Dataset(spark, data_dir).usable_rows()
    filtered_df = rules.filter_by_rule(
        ledger_df,
        budget=budget,
        chapter=chapter,
        section=section,
        paragraph=paragraph,
        article=article,
        district=district,
    )
    return filtered_df.select(
        *ledger.RECORD_KEY,
        "bank_date",
        "office",
        "district",
        "section",
        "code",
        "amount",
    )


def rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail: one row per ledger row and matching rule, with the weighted amount."""
    data = Dataset(spark, data_dir)
    weighted_value = apply_weight(F.col("amount"), F.col("coef")).alias("value")
    matches_df = rules.match(data.usable_rows(), data.config.rules)
    return matches_df.select(
        *ledger.RECORD_KEY,
        "bank_date",
        "district",
        *rules.RULE_KEY,
        "line_code",
        "amount",
        weighted_value,
    )


def rule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's weighted total per day and district.

    A rule is keyed by its entry and its position in that entry. ``amount`` is unweighted and ``value`` is weighted.
    """
    data = Dataset(spark, data_dir)
    return rules.rule_totals(data.usable_rows(), data.config.rules)


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipts by day, report line and district.

    Returns a row wherever a rule matched, including lines outside the layout and totals of 0.
    """
    return Dataset(spark, data_dir).line_totals()


def unknown_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger amounts for offices that are missing from the configuration.

    Returns one row per unknown office. Counts include rows with a missing date or amount.
    """
    data = Dataset(spark, data_dir)
    return ledger.find_unknown_offices(data.ledger(), data.config.offices)


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts that match no rule and are therefore excluded from every report.

    Returns one row per account, keyed by district, budget, section and code.
    """
    data = Dataset(spark, data_dir)
    return coverage.find_unmatched_receipts(data.usable_rows(), data.config.rules)


def allocation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each account's shares sum to one across the state and town budget totals.

    ``verdict`` is ``none``, ``under``, ``full`` or ``over``, and ``unallocated`` is the remaining amount.
    """
    data = Dataset(spark, data_dir)
    return coverage.compute_allocation_coverage(
        data.usable_rows(), data.config.rules, data.config.subtotals
    )


def ledger_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's ledger total with the main report lines.

    Each ledger row is assigned to exactly one of five buckets. ``weighting`` is the effect of rule weights and
    multiple matches on the last bucket, ``in_main``.
    """
    data = Dataset(spark, data_dir)
    config = data.config
    return coverage.reconcile(
        data.ledger(), config.offices, config.rules, config.layout, config.columns
    )


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rules that match the same records, with the overlapping amount.

    ``same_line`` flags pairs that double count within one line, which is rarely intended.
    """
    data = Dataset(spark, data_dir)
    return coverage.find_rule_overlaps(data.usable_rows(), data.config.rules)


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage volume and recency per rule to identify unused and stale rules.

    Returns a row for every rule. ``idle_days`` is the number of days from its last match to the latest ledger date.
    """
    data = Dataset(spark, data_dir)
    return coverage.compute_rule_usage(data.usable_rows(), data.config.rules)


def linked_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of lines that share receipts and must be reviewed together when a weight changes.

    Returns one row per line in the rule file. A group is identified by its smallest line; ``links`` counts
    direct links.
    """
    data = Dataset(spark, data_dir)
    return coverage.group_linked_lines(
        data.usable_rows(), data.config.rules, data.config.table("tax_rules")
    )


def rule_change_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals that the draft rules would change, over the full history.

    The draft is applied as is, including any errors. Unchanged totals are omitted.
    """
    data = Dataset(spark, data_dir)
    draft_rules_df = rules.flatten(data.config.table("draft_rules"))
    return coverage.compute_restatement(
        data.usable_rows(), data.config.rules, draft_rules_df
    )

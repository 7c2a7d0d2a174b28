"""Rule coverage of the ledger: amounts that are unmatched, split, double-counted or affected by a rule change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.functions.codes import parse_classification
from levybook.functions.dates import month_start
from levybook.functions.money import VALUE_TYPE, total, apply_weight
from levybook.operators.graph import connected_components
from levybook.operators.layout import MAIN
from levybook.operators.ledger import with_district
from levybook.operators.report import (
    REPORT_COLUMNS,
    ReportColumns,
    get_report_districts,
)
from levybook.operators.rules import (
    ACCOUNT,
    MATCH_FIELDS,
    RULE_KEY,
    accounts,
    line_totals,
    match,
    weighted_amount,
)
from levybook.runtime import broadcast_if_small, checkpoint


def _aggregate_accounts_with_dates(rows: DataFrame) -> DataFrame:
    return accounts(rows, first_date=F.min("bank_date"), last_date=F.max("bank_date"))


def find_unmatched_receipts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the accounts that match no rule, with their totals and date ranges."""
    unmatched = match(_aggregate_accounts_with_dates(rows), rules, "left_anti")
    return unmatched.select(*ACCOUNT, "records", "amount", "first_date", "last_date")


def compute_allocation_coverage(
    rows: DataFrame,
    rules: DataFrame,
    subtotals: DataFrame,
    budget_totals: tuple[str, ...] = ("state", "town"),
) -> DataFrame:
    """Compute each account's weight in each budget total and check whether the weights sum to 1."""
    subtotals_by_line = (
        subtotals.select("subtotal_id", F.explode("line_codes").alias("line_code"))
        .groupBy("line_code")
        .agg(F.collect_set("subtotal_id").alias("subtotal_ids"))
    )
    rules_with_subtotals = rules.join(
        broadcast_if_small(subtotals_by_line), "line_code"
    )
    weights = {
        f"{name}_weight": total("coef", F.array_contains("subtotal_ids", name)).cast(
            VALUE_TYPE
        )
        for name in budget_totals
    }
    share = sum(F.col(name) for name in weights)
    status = (
        F.when(share == 0, "none")
        .when(share == 1, "full")
        .when(share > 1, "over")
        .otherwise("under")
    )
    return (
        match(accounts(rows), rules_with_subtotals, "left")
        .groupBy(*ACCOUNT, "amount")
        .agg(*[weight.alias(name) for name, weight in weights.items()])
        .withColumns(
            {"verdict": status, "unallocated": apply_weight(F.col("amount"), 1 - share)}
        )
    )


def reconcile(
    ledger: DataFrame,
    offices: DataFrame,
    rules: DataFrame,
    layout: DataFrame,
    columns: ReportColumns = REPORT_COLUMNS,
) -> DataFrame:
    """Reconcile each date's ledger total with the sum of the main lines in the report's districts."""
    valid_rows = ledger.filter(
        F.col("bank_date").isNotNull() & F.col("amount").isNotNull()
    )
    in_report = F.col("district").isin(get_report_districts(columns))
    # Rows outside the report's districts need no account key, so null it out to combine them before the shuffle.
    account_cols = [
        F.when(in_report, F.col(name)).alias(name)
        for name in ("budget", "section", "code")
    ]
    daily_totals = (
        with_district(valid_rows, offices, "left")
        .groupBy("bank_date", "district", *account_cols)
        .agg(F.sum("amount").alias("amount"))
        .withColumns(parse_classification(F.col("code")))
    )
    line_blocks = broadcast_if_small(layout.select("line_code", "block"))
    account_weights = (
        match(daily_totals, rules.join(line_blocks, "line_code", "left"), "left")
        .groupBy("bank_date", *ACCOUNT, "amount")
        .agg(
            F.count("coef").alias("matches"),
            F.sum(F.when(F.col("block") == MAIN, F.col("coef"))).alias("weight"),
        )
    )
    buckets = {
        "unknown_office": F.col("district").isNull(),
        "other_district": ~in_report,
        "unmatched": F.col("matches") == 0,
        "outside_main": F.col("weight").isNull(),
        "in_main": F.lit(True),
    }
    bucket = F.coalesce(
        *[F.when(condition, name) for name, condition in buckets.items()]
    )
    return (
        account_weights.withColumn("bucket", bucket)
        .groupBy("bank_date")
        .agg(
            F.sum("amount").alias("ledger_amount"),
            *[total("amount", F.col("bucket") == name).alias(name) for name in buckets],
            total(apply_weight(F.col("amount"), F.col("weight"))).alias("reported"),
        )
        .withColumn("weighting", F.col("reported") - F.col("in_main"))
    )


def compute_rule_usage(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute match volume and recency for each rule, including rules that have never matched."""
    usage = checkpoint(
        match(_aggregate_accounts_with_dates(rows), rules, "left").drop(
            "line_code", "coef"
        )
    )
    latest_date = usage.agg(F.max("last_date")).scalar()
    return (
        rules.drop(*MATCH_FIELDS)
        .join(usage, list(RULE_KEY), "left")
        .groupBy(*RULE_KEY, "line_code")
        .agg(
            total("records").alias("records"),
            F.count_distinct("district").alias("districts"),
            total(weighted_amount()).alias("value"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("idle_days", F.datediff(latest_date, "last_date"))
    )


def _aggregate_by_rule_set(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct set of two or more ``rules`` that match the same rows, with those rows' totals.

    The ledger is aggregated to these sets before rules are paired or linked, so the cost of that step
    depends only on the rule file.
    """
    matched_rules = F.sort_array(F.collect_list(F.struct(*RULE_KEY, "line_code")))
    return (
        match(accounts(rows), rules)
        .groupBy(*ACCOUNT, "records", "amount")
        .agg(matched_rules.alias("rules"))
        .filter(F.size("rules") > 1)
        .groupBy("rules")
        .agg(F.sum("records").alias("records"), F.sum("amount").alias("amount"))
    )


def find_rule_overlaps(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the pairs of rules that match the same rows, earlier rule first, with the totals of those rows."""
    exploded = _aggregate_by_rule_set(rows, rules).select(
        "*", F.posexplode("rules").alias("position", "a")
    )
    pairs = exploded.withColumn(
        "b", F.explode(F.slice("rules", F.col("position") + 2, F.size("rules")))
    )
    return pairs.groupBy(
        F.col("a.entry_no").alias("entry_a"),
        F.col("a.clause_no").alias("clause_a"),
        F.col("b.entry_no").alias("entry_b"),
        F.col("b.clause_no").alias("clause_b"),
        F.col("a.line_code").alias("line_a"),
        F.col("b.line_code").alias("line_b"),
        (F.col("a.line_code") == F.col("b.line_code")).alias("same_line"),
    ).agg(F.sum("records").alias("records"), F.sum("amount").alias("amount"))


def group_linked_lines(
    rows: DataFrame, rules: DataFrame, line_codes: DataFrame
) -> DataFrame:
    """Group the lines in ``line_codes`` into connected components, linking lines that match the same rows."""
    linked_lines = _aggregate_by_rule_set(rows, rules).select(
        F.col("rules")["line_code"].alias("lines")
    )
    singletons = line_codes.select(F.array("line_code").alias("lines"))
    graph = (
        linked_lines.unionByName(singletons)
        .withColumn("node", F.explode("lines"))
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("neighbours"))
    )
    members = F.collect_list(
        F.struct(
            F.col("node").alias("line_code"), (F.size("neighbours") - 1).alias("links")
        )
    )
    return (
        connected_components(graph)
        .groupBy(F.col("component").alias("group_code"))
        .agg(members.alias("members"))
        .select(
            "group_code", F.size("members").alias("group_size"), F.inline("members")
        )
        .select("line_code", "group_code", "group_size", "links")
    )


def compute_restatement(
    rows: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Return the monthly line totals that differ between two rule sets, applying both in a single pass."""
    all_rules = old_rules.withColumn("is_new", F.lit(False)).unionByName(
        new_rules.withColumn("is_new", F.lit(True))
    )
    group_keys = ("month", "line_code", "district")
    return (
        line_totals(
            rows.withColumn("month", month_start()), all_rules, (*group_keys, "is_new")
        )
        .groupBy(*group_keys)
        .agg(
            total("value", ~F.col("is_new")).alias("old_value"),
            total("value", F.col("is_new")).alias("new_value"),
        )
        .withColumn("difference", F.col("new_value") - F.col("old_value"))
        .filter(F.col("difference") != 0)
    )

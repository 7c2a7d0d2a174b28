"""Suggest report lines for codes that no rule covers.

The classification is hierarchical, so a code most likely maps to the same line as covered codes with
the same prefix. Covered codes vote for their lines at every level, and an uncovered code gets the
top-voted line of the most specific level that has votes. Typos are corrected before the prefix lookup.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levybook.functions.money import ratio
from levybook.operators.layout import MAIN, filter_to_block_lines
from levybook.operators.rules import accounts, match
from levybook.runtime import broadcast_if_small, checkpoint, prepare_lookup

# Hierarchy levels, most specific first, as (prefix length, whether the budget must match).
_HIERARCHY_LEVELS = {
    "code": (8, True),
    "paragraph": (6, True),
    "chapter": (4, True),
    "code_in_any_budget": (8, False),
    "chapter_in_any_budget": (4, False),
    "group": (2, True),
    "class": (1, True),
    "budget": (0, True),
    "any": (0, False),
}
# Latin and Cyrillic homoglyphs that get typed in place of digits, and the digits they map to.
_LOOK_ALIKES = "OoОоIlІЗз"
_DIGITS_MEANT = "000011133"


def _explode_code_families(codes: DataFrame) -> DataFrame:
    """Explode each row into one per hierarchy level, with a ``family`` key built from its budget and code prefix."""
    normalized_code = F.translate(F.trim("code"), _LOOK_ALIKES, _DIGITS_MEANT)
    family_keys = [
        F.struct(
            F.lit(level).alias("level"),
            F.lit(basis).alias("basis"),
            (F.col("budget") if same_budget else F.lit(0)).alias("budget"),
            normalized_code.substr(1, prefix_length).alias("prefix"),
        )
        for level, (basis, (prefix_length, same_budget)) in enumerate(
            _HIERARCHY_LEVELS.items()
        )
    ]
    return codes.withColumn("family", F.explode(F.array(*family_keys)))


def compute_line_shares(coded_accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each line's weighted share of a covered code's records. The shares of a code sum to 1."""
    weights = (
        match(coded_accounts, rules)
        .groupBy("budget", "code", "line_code")
        .agg(F.sum(F.col("records") * F.col("coef")).alias("weight"))
        .filter(F.col("weight") > 0)
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("budget", "code"))
    return weights.select("budget", "code", "line_code", share.alias("share"))


def suggest_lines(codes: DataFrame, shares: DataFrame) -> DataFrame:
    """Add the top-voted ``line_code`` and its hierarchy level, ``basis``, to each budget and code.

    ``relatives`` is the number of covered codes that voted, and ``agreement`` is the suggested line's
    share of their votes. All four columns are null only if no code is covered at all.
    """
    top_lines = (
        _explode_code_families(shares)
        .groupBy("family", "line_code")
        .agg(F.sum("share").alias("votes"))
        .groupBy("family")
        .agg(
            F.min_by("line_code", F.struct(-F.col("votes"), "line_code")).alias(
                "line_code"
            ),
            F.round(F.sum("votes")).cast("long").alias("relatives"),
            ratio(F.max("votes"), F.sum("votes")).alias("agreement"),
        )
    )
    level_with_votes = F.when(F.col("line_code").isNotNull(), F.col("family.level"))
    best_match = F.min_by(
        F.struct("line_code", "family.basis", "relatives", "agreement"),
        level_with_votes,
    )
    return (
        _explode_code_families(codes)
        .join(prepare_lookup(top_lines), "family", "left")
        .groupBy(*codes.columns)
        .agg(best_match.alias("suggestion"))
        .select(*codes.columns, "suggestion.*")
    )


def suggest_lines_for_unmatched(
    rows: DataFrame, rules: DataFrame, layout: DataFrame
) -> DataFrame:
    """Return one row per budget and code with unmatched receipts, along with its suggested main line."""
    coded_accounts = checkpoint(accounts(rows.filter(F.col("code").isNotNull())))
    unmatched = (
        match(coded_accounts, rules, "left_anti")
        .groupBy("budget", "code")
        .agg(F.sum("records").alias("records"), F.sum("amount").alias("amount"))
    )
    suggested = suggest_lines(
        unmatched,
        compute_line_shares(coded_accounts, filter_to_block_lines(rules, layout, MAIN)),
    )
    return suggested.join(
        broadcast_if_small(layout.select("line_code", "name")), "line_code", "left"
    ).select(
        "budget",
        "code",
        "records",
        "amount",
        "line_code",
        "name",
        "basis",
        "relatives",
        "agreement",
    )

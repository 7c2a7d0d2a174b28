"""Daily HTML report: run and bank dates, main table, footer and contribution, in whole major currency units."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.dates import date_label, document_name
from levybook.functions.markup import (
    escape,
    escape_text,
    concat_lines_ordered,
    unescape,
)
from levybook.functions.money import VALUE_TYPE, format_thousands, to_units
from levybook.operators.layout import FOOTER, MAIN
from levybook.operators.report import REPORT_COLUMNS, ReportColumns
from levybook.presentation import Presentation

CONTRIBUTION = "contribution"

# The row CSS classes match the style names conventionally used in the configuration.
STYLESHEET = """
body { font: 15px/1.4 system-ui, sans-serif; margin: 2rem; color: #1b1b1b; }
table { border-collapse: collapse; table-layout: fixed; inline-size: 100%; margin-block: 1rem; }
th, td { padding: 0.15rem 0.6rem; text-align: end; font-variant-numeric: tabular-nums; }
tr > :first-child { inline-size: 40%; text-align: start; white-space: pre-wrap; }
th { border-block-end: medium solid; }
tr.single { border-block-end: thin solid; }
tr.double { border-block: medium double; font-weight: 700; }
tr.emphasis { font-weight: 600; }
tr.italic, #footer { font-style: italic; }
#footer, #contribution { font-size: 0.85em; }
"""

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html>
<head><meta charset="utf-8"><title>%5$s %2$s</title><style>%3$s</style></head>
<body>
<p>%6$s <b id="run-date">%1$s</b> %7$s <b id="bank-date">%2$s</b></p>
%4$s
</body>
</html>
"""
_TABLE_TEMPLATE = '<table id="%s">\n%s\n</table>'


@dataclass(frozen=True)
class PageStyle:
    """Page formatting options. ``mark`` is the thousands separator, or ``None`` for no separator."""

    mark: str | None = " "
    stylesheet: str = STYLESHEET

    def figure(self, minor_units: Column) -> Column:
        return format_thousands(to_units(minor_units), self.mark)

    def contribution(self, amount: Column) -> Column:
        """Format the contribution. Returns null if the amount is null or exactly 0, so the page omits it."""
        return F.when(amount != 0, self.figure(amount))


def _render_row(css_class: Column, name: Column, values: list[Column]) -> Column:
    cells = "<td>%s</td>" * (1 + len(values))
    return F.format_string(
        f'<tr class="%s">{cells}</tr>', escape(css_class), escape(name), *values
    )


def _escaped_literal(text: str) -> Column:
    return F.lit(escape_text(text))


def _render_header_row(presentation: Presentation) -> Column:
    titles = [
        presentation.term("name"),
        *map(presentation.heading, presentation.columns),
    ]
    return F.lit(
        "<tr>"
        + "".join(f"<th>{escape_text(title)}</th>" for title in titles)
        + "</tr>\n"
    )


def pages(
    report_df: DataFrame,
    contributions_df: DataFrame,
    run_date: date,
    style: PageStyle = PageStyle(),
    presentation: Presentation = Presentation(),
) -> DataFrame:
    """Render one UTF-8 page per date from an unrounded, styled report and each date's contribution ``amount``."""
    columns = presentation.columns
    get_label = presentation.term
    row = _render_row(
        F.col("style"), F.col("name"), [style.figure(F.col(name)) for name in columns]
    )
    blocks = {
        name: concat_lines_ordered(F.col("row_no"), F.when(F.col("block") == name, row))
        for name in (MAIN, FOOTER)
    }
    daily_df = (
        report_df.groupBy("bank_date")
        .agg(*[rows.alias(name) for name, rows in blocks.items()])
        .join(contributions_df.select("bank_date", "amount"), "bank_date", "left")
    )

    blank = F.lit("")
    amount_text = style.contribution(F.col("amount"))
    caption = F.format_string(
        "<caption>%s</caption>", _escaped_literal(get_label("contribution"))
    )
    contribution = F.concat(
        caption, _render_row(blank, blank, [blank] * (len(columns) - 1) + [amount_text])
    )
    tables = F.concat_ws(
        "\n",
        F.format_string(
            _TABLE_TEMPLATE,
            F.lit(MAIN),
            F.concat(_render_header_row(presentation), MAIN),
        ),
        F.format_string(_TABLE_TEMPLATE, F.lit(FOOTER), FOOTER),
        F.when(
            amount_text.isNotNull(),
            F.format_string(_TABLE_TEMPLATE, F.lit(CONTRIBUTION), contribution),
        ),
    )
    bank_date = F.col("bank_date")
    dates = date_label(F.lit(run_date)), date_label(bank_date)
    labels = [
        _escaped_literal(get_label(name)) for name in ("title", "run_date", "bank_date")
    ]
    page = F.format_string(
        _PAGE_TEMPLATE, *dates, F.lit(style.stylesheet), tables, *labels
    )
    return daily_df.select(
        document_name(bank_date, "html").alias("file_name"),
        F.encode(page, "UTF-8").alias("content"),
    )


def _read_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the data rows of the published pages, with their raw ``cells`` and the page's ``headings``."""
    return (
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.html")
        .select(
            F.col("_metadata.file_name"),
            F.regexp_extract("value", '<b id="run-date">(.*?)</b>', 1).alias(
                "run_label"
            ),
            F.regexp_extract("value", '<b id="bank-date">(.*?)</b>', 1).alias(
                "date_label"
            ),
            F.regexp_extract_all("value", F.lit("(?s)<table .*?</table>"), 0).alias(
                "tables"
            ),
        )
        .withColumn("table", F.explode_outer("tables"))
        .withColumns(
            {
                "block": F.regexp_extract("table", '<table id="(.*?)">', 1),
                "caption": F.regexp_extract("table", "(?s)<caption>(.*?)</caption>", 1),
                "headings": F.regexp_extract_all(
                    F.get("tables", 0), F.lit("(?s)<th>(.*?)</th>"), 1
                ),
            }
        )
        .select(
            "*",
            F.posexplode(
                F.regexp_extract_all("table", F.lit("(?s)<tr class=.*?</tr>"), 0)
            ).alias("at", "row"),
        )
        .withColumns(
            {
                "row_no": F.col("at") + 1,
                "cells": F.regexp_extract_all("row", F.lit("(?s)<td>(.*?)</td>"), 1),
            }
        )
        .withColumn("name", unescape(F.col("cells")[0]))
    )


def read_pages(
    spark: SparkSession, folder: str, columns: ReportColumns = REPORT_COLUMNS
) -> DataFrame:
    """Read the published pages into one row per HTML table row, keeping values as formatted strings."""
    css_class = unescape(F.regexp_extract("row", '(?s)<tr class="(.*?)">', 1)).alias(
        "css_class"
    )
    value_cols = [
        F.col("cells")[position].alias(name)
        for position, name in enumerate(columns, start=1)
    ]
    rows_df = _read_table_rows(spark, folder)
    return rows_df.select(
        "file_name",
        "block",
        "row_no",
        "run_label",
        "date_label",
        css_class,
        "name",
        *value_cols,
    )


def read_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published pages into one row per numeric value, with its column position and ``heading``."""
    value_cells = F.filter(
        "cells", lambda cell, position: (position > 0) & (cell != "")
    )
    column_no = F.col("pos") + 1
    heading = F.when(F.col("block") == CONTRIBUTION, F.col("caption")).otherwise(
        F.get("headings", column_no)
    )
    value = F.regexp_replace("col", "(?<=[0-9])[^0-9]", "").cast(VALUE_TYPE)
    return (
        _read_table_rows(spark, folder)
        .select("*", F.posexplode(value_cells))
        .withColumns(
            {"column_no": column_no, "heading": unescape(heading), "value": value}
        )
        .select("file_name", "block", "row_no", "column_no", "name", "heading", "value")
    )

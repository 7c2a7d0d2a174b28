"""Report layout: the rows, their order, their styles and the lines that each row sums.

The configuration uses three row numbering schemes. A subtotal lists ``line_no`` values, a placement
uses a zero-based position among the main lines, and a style marker is the final row number minus 2.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levybook.runtime import broadcast_if_small

MAIN, FOOTER = "main", "footer"
MARKER_OFFSET = 2


def filter_block(rows: DataFrame, block: str) -> DataFrame:
    return rows.filter(F.col("block") == block)


def filter_to_block_lines(df: DataFrame, layout: DataFrame, block: str) -> DataFrame:
    """Filter rules or totals to the lines of one block."""
    return df.join(
        broadcast_if_small(filter_block(layout, block).select("line_code")),
        "line_code",
        "left_semi",
    )


def build_detail_rows(layout: DataFrame) -> DataFrame:
    """Add a zero-based ``line_position`` per block and a ``line_codes`` array holding the line's own code."""
    block_window = Window.partitionBy("block").orderBy("line_no", "line_code")
    return layout.withColumns(
        {
            "line_position": F.row_number().over(block_window) - 1,
            "line_codes": F.array("line_code"),
        }
    )


def build_subtotal_rows(subtotals: DataFrame, layout: DataFrame) -> DataFrame:
    """Return each subtotal with ``line_codes``, the distinct main lines that it references."""
    main_lines = broadcast_if_small(
        filter_block(layout, MAIN).select(
            "line_no", F.struct("line_no", "line_code").alias("line")
        )
    )
    return (
        subtotals.withColumn("line_no", F.explode_outer("line_nos"))
        .join(main_lines, "line_no", "left")
        .groupBy("subtotal_id", "name")
        .agg(F.sort_array(F.collect_set("line"))["line_code"].alias("line_codes"))
    )


def report_rows(
    layout: DataFrame, subtotals: DataFrame, placements: DataFrame
) -> DataFrame:
    """Return the detail rows and placed subtotals, numbered from 1 within each block in print order."""
    subtotal_rows = placements.join(
        broadcast_if_small(build_subtotal_rows(subtotals, layout)), "subtotal_id"
    ).withColumns({"block": F.lit(MAIN), "line_position": F.col("after_pos")})
    block_window = Window.partitionBy("block")
    print_order = block_window.orderBy("line_position", F.col("seq").asc_nulls_first())
    return (
        build_detail_rows(layout)
        .unionByName(subtotal_rows, allowMissingColumns=True)
        .withColumn("lines", F.count("line_code").over(block_window))
        .filter(
            (F.col("line_position") >= 0) & (F.col("line_position") < F.col("lines"))
        )
        .withColumn("row_no", F.row_number().over(print_order))
        .select("block", "row_no", "line_code", "subtotal_id", "name", "line_codes")
    )


def with_styles(rows: DataFrame, styles: DataFrame) -> DataFrame:
    """Add ``style``: the names of all styles applied to a main row, in configuration order."""
    style_names = F.array_distinct(
        F.sort_array(F.collect_set(F.struct("seq", "style")))["style"]
    )
    row_styles = (
        styles.withColumn("marker", F.explode("markers"))
        .groupBy((F.col("marker").cast("bigint") + MARKER_OFFSET).alias("row_no"))
        .agg(F.lit(MAIN).alias("block"), F.array_join(style_names, " ").alias("style"))
    )
    return rows.join(
        broadcast_if_small(row_styles), ["block", "row_no"], "left"
    ).fillna({"style": ""})

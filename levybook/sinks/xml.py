"""XML exchange files: each date's main report in unrounded minor currency units, encoded as windows-1251."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.dates import format_compact_date, document_name
from levybook.functions.markup import (
    escape_cp1251_xml,
    encode_cp1251,
    concat_lines_ordered,
)
from levybook.functions.money import VALUE_TYPE
from levybook.operators.layout import MAIN, filter_block
from levybook.presentation import Presentation

# Exchange format definition: encoding, document structure and district element prefix.
ENCODING = "windows-1251"
_DOCUMENT_TEMPLATE = f"""<?xml version="1.0" encoding="{ENCODING}"?>
<bank>
\t<bank_date>%s</bank_date>
\t<data>
%s
\t</data>
</bank>
"""
_DISTRICT_PREFIX = "raj"


def _get_element_names(presentation: Presentation) -> dict[str, str]:
    return {
        name: f"{_DISTRICT_PREFIX}{district}"
        for name, (district,) in presentation.district_columns.items()
    }


def _format_decimal(value: Column) -> Column:
    return F.regexp_replace(value.cast(VALUE_TYPE).cast("string"), r"\.?0{1,6}\z", "")


def render_exchange_files(
    report_df: DataFrame, presentation: Presentation = Presentation()
) -> DataFrame:
    """Render one document per date from an unrounded report with the presentation's district columns (no footer)."""
    elements = _get_element_names(presentation)
    children = "".join(
        f"\t\t\t<{tag}>%s</{tag}>\n" for tag in ["name", *elements.values()]
    )
    values = [_format_decimal(F.col(name)) for name in elements]
    line = F.format_string(
        f"\t\t<line>\n{children}\t\t</line>", escape_cp1251_xml(F.col("name")), *values
    )
    daily_df = (
        filter_block(report_df, MAIN)
        .groupBy("bank_date")
        .agg(concat_lines_ordered(F.col("row_no"), line).alias("lines"))
    )
    bank_date = F.col("bank_date")
    document = F.format_string(
        _DOCUMENT_TEMPLATE, format_compact_date(bank_date), "lines"
    )
    return daily_df.select(
        document_name(bank_date, "xml").alias("file_name"),
        encode_cp1251(document).alias("content"),
    )


def read_exchange_files(
    spark: SparkSession, folder: str, presentation: Presentation = Presentation()
) -> DataFrame:
    """Parse the published files with Spark's XML reader into one row per ``line`` element."""
    tags = list(_get_element_names(presentation).values())
    value_fields_ddl = "".join(f", `{tag}` {VALUE_TYPE}" for tag in tags)
    documents_df = (
        spark.read.schema(
            f"bank_date string, data struct<line array<struct<name string{value_fields_ddl}>>>"
        )
        .options(
            rowTag="bank",
            encoding=ENCODING,
            ignoreSurroundingSpaces=False,
            mode="FAILFAST",
        )
        .load(folder, format="xml", pathGlobFilter="*.xml")
    )
    lines_df = documents_df.select(
        "_metadata.file_name",
        "bank_date",
        F.posexplode("data.line").alias("position", "line"),
    )
    return lines_df.select(
        "file_name",
        (F.col("position") + 1).alias("row_no"),
        F.col("bank_date").alias("date_text"),
        F.coalesce("line.name", F.lit("")).alias("name"),
        *[f"line.`{tag}`" for tag in tags],
    )


def read_figures(
    spark: SparkSession, folder: str, presentation: Presentation
) -> DataFrame:
    """Read the published files into one row per value, with its column position and element name as ``heading``."""
    tags = list(_get_element_names(presentation).values())
    values = F.array(*[f"`{tag}`" for tag in tags]).cast(f"array<{VALUE_TYPE}>")
    heading = F.get(F.lit(tags).cast("array<string>"), "at")
    return (
        read_exchange_files(spark, folder, presentation)
        .select(
            "file_name", "row_no", "name", F.posexplode(values).alias("at", "value")
        )
        .withColumns(
            {"block": F.lit(MAIN), "column_no": F.col("at") + 1, "heading": heading}
        )
        .drop("at")
    )

"""Column expressions for parsing statement file names and budget classification codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from levybook.functions.dates import parse_base36_date

# Values of the budget, scope and kind characters in a file name.
STATE_BUDGET, LOCAL_BUDGET = 0, 1
CONSOLIDATED_SCOPE, TERRITORIAL_SCOPE = "0", "1"
STATEMENT_KIND = "0"

# Two arbitrary characters, budget digit, scope, kind, month, day, sequence number, a dot and the office code.
FILE_NAME_PATTERN = r"(?s)\A.{2}[0-9].{5}\..{3}\z"


def parse_file_name(file_name: Column, year: int) -> dict[str, Column]:
    """Parse a file name such as ``FT010BL1.360`` into its fields. All are null if it does not match the pattern."""
    file_name = F.when(file_name.rlike(FILE_NAME_PATTERN), file_name)
    return {
        "budget": F.substring(file_name, 3, 1).try_cast("int"),
        "scope": F.substring(file_name, 4, 1),
        "kind": F.substring(file_name, 5, 1),
        "bank_date": parse_base36_date(F.substring(file_name, 6, 2), year),
        "office": F.substring(file_name, 10, 3),
    }


def parse_classification(code: Column) -> dict[str, Column]:
    """Split an eight-digit code into its three levels, as strings. A shorter code yields truncated or empty parts."""
    return {
        "chapter": F.substring(code, 1, 4),
        "paragraph": F.substring(code, 5, 2),
        "article": F.substring(code, 7, 2),
    }


def is_digits(text: Column, length: int) -> Column:
    """Check whether ``text`` consists of exactly ``length`` ASCII digits."""
    return text.rlike(rf"\A[0-9]{{{length}}}\z")

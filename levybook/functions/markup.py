"""Text escaping and encoding for HTML and XML documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that must be escaped in markup. Parsers normalize an unescaped carriage return to a line feed.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}
# Characters that XML 1.0 forbids even as character references.
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# The upper half of windows-1251, in which only 0x98 is unassigned.
_CP1251_BYTES = bytes(byte for byte in range(0x80, 0x100) if byte != 0x98)
_CP1251_CHARACTERS = _CP1251_BYTES.decode("cp1251")


def escape(text: Column) -> Column:
    for character, entity in _XML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def escape_text(text: str) -> str:
    """Escape a Python string the same way :func:`escape` escapes a column."""
    return text.translate(str.maketrans(_XML_ENTITIES))


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for character, entity in reversed(_XML_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def escape_cp1251_xml(text: Column) -> Column:
    """Escape text for XML, replacing characters outside windows-1251 with numeric character references."""
    sanitized = F.regexp_replace(
        escape(text), _INVALID_XML_CHARS_PATTERN, "\N{REPLACEMENT CHARACTER}"
    )

    def escape_char(character: Column) -> Column:
        is_encodable = (F.ascii(character) < 0x80) | F.lit(_CP1251_CHARACTERS).contains(
            character
        )
        return F.when(is_encodable, character).otherwise(
            F.format_string("&#%d;", F.ascii(character))
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(sanitized, F.lit("(?s)."), 0), escape_char), ""
    )


def encode_cp1251(text: Column) -> Column:
    """Encode the output of :func:`escape_cp1251_xml` as windows-1251, which Spark does not support natively."""
    return F.encode(
        F.translate(text, _CP1251_CHARACTERS, _CP1251_BYTES.decode("latin-1")),
        "ISO-8859-1",
    )


def concat_lines_ordered(position: Column, text: Column) -> Column:
    """Aggregate a group's non-null ``text`` values into a newline-separated string, ordered by ``position``."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(position.alias("position"), text.alias("text")))
    )
    return F.array_join(sorted_lines["text"], "\n")

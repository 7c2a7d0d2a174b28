"""Convert between hand-written YAML configuration and the configuration tables.

Each section has its own top-level key, so the sections can be split across any number of files::

    config: {treasury_files: [{file: {code: "101", raj: 83}, inverse: true}]}
    tax: [{_code: "L01", row: [{query: {bd: 0, rd: "1101", rozd: 1, pg: "01", coef: 0.9}}]}]
    etalons: [{code: "L01", name: Sales tax, row: 10}]
    footer: []
    sums: [{varname: state, desc: STATE, lines: [10]}]
    insert: [{varname: state, line: 0}]
    divs: {double: [0]}

The following sections are optional::

    draft_tax: []                 # proposed rules in the same format as tax; may be invalid
    groups: {coast: [83, 87]}
    columns: {north: {heading: North, districts: [83, 87]}}
    wording: {contribution: Dues}

Entries are numbered in document order. An unquoted ``null`` is a missing value.
"""

from collections.abc import Callable, Mapping
from decimal import Decimal, InvalidOperation
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levybook import files
from levybook.errors import ConfigurationError
from levybook.sources.tables import PRESENTATION_SCHEMAS, SCHEMAS

try:
    import yaml
except ImportError:
    yaml = None

Document = Mapping[str, Any]

# Maps each layout section to its report block.
_BLOCKS = {"etalons": "main", "footer": "footer"}


def _nullable(parser: Callable[[Any], Any]) -> Callable[[Any], Any]:
    return lambda value: None if value is None else parser(value)


def _parse_weight(value: Any) -> Decimal:
    weight = Decimal(str(value))
    if weight != round(weight, 6) or abs(weight) >= 1000:
        raise ValueError(
            f"the weight {value} has more than three digits before or six after the point"
        )
    return weight


_number = _nullable(int)
_text = _nullable(str)
_weight = _nullable(_parse_weight)
_parse_numbers = _nullable(lambda values: [_number(value) for value in values])
_parse_bool = _nullable(lambda value: str(value).lower() in ("true", "yes", "on"))

# Maps each clause key to its field name and value parser.
_CLAUSE_KEYS = {
    "bd": ("budget", _number),
    "rd": ("chapter", _text),
    "rozd": ("section", _text),
    "pg": ("paragraph", _text),
    "st": ("article", _text),
    "raj": ("district", _number),
    "coef": ("coef", _weight),
}
_REQUIRED_KEYS = frozenset({"bd", "rd"})


def _parse_clause(
    query: Document | None, required_keys: frozenset[str]
) -> dict[str, Any] | None:
    """Parse a rule clause, rejecting unknown keys because a typo would silently become a wildcard."""
    if query is None:
        return None
    if not required_keys <= query.keys() <= _CLAUSE_KEYS.keys():
        raise ValueError(
            f"the clause {dict(query)} needs bd and rd, and no keys but {', '.join(_CLAUSE_KEYS)}"
        )
    return {
        field: parser(query.get(key)) for key, (field, parser) in _CLAUSE_KEYS.items()
    }


def _parse_rule_entries(
    entries: list[Document], required_keys: frozenset[str]
) -> list[tuple]:
    return [
        (
            entry_no,
            _text(entry["_code"]),
            entry["row"]
            and [_parse_clause(item["query"], required_keys) for item in entry["row"]],
        )
        for entry_no, entry in enumerate(entries, start=1)
    ]


def _rows(document: Document) -> dict[str, list[tuple]]:
    rows_by_table = {
        "offices": [
            (
                _text(entry["file"]["code"]),
                int(entry["file"]["raj"]),
                _parse_bool(entry.get("inverse", False)),
            )
            for entry in document["config"]["treasury_files"]
        ],
        "tax_rules": _parse_rule_entries(document["tax"], _REQUIRED_KEYS),
        "report_layout": [
            (_text(line["code"]), block, line["name"] or "", int(line["row"]))
            for section, block in _BLOCKS.items()
            for line in document[section] or []
        ],
        "report_subtotals": [
            (entry["varname"], entry["desc"] or "", _parse_numbers(entry["lines"]))
            for entry in document["sums"] or []
        ],
        "subtotal_placements": [
            (seq, placement["varname"], int(placement["line"]))
            for seq, placement in enumerate(document["insert"] or [], start=1)
        ],
        "report_styles": [
            (seq, style, _parse_numbers(markers))
            for seq, (style, markers) in enumerate(
                (document["divs"] or {}).items(), start=1
            )
        ],
        "draft_rules": _parse_rule_entries(
            document.get("draft_tax") or [], frozenset()
        ),
        "district_groups": [
            (name, _parse_numbers(districts))
            for name, districts in (document.get("groups") or {}).items()
        ],
    }
    if document.get("columns"):
        rows_by_table["report_columns"] = [
            (
                seq,
                name,
                column.get("heading"),
                [int(district) for district in column["districts"]],
            )
            for seq, (name, column) in enumerate(document["columns"].items(), start=1)
        ]
    if document.get("wording"):
        rows_by_table["report_wording"] = [
            (term, text or "") for term, text in document["wording"].items()
        ]
    return rows_by_table


def to_tables(spark: SparkSession, document: Document) -> dict[str, DataFrame]:
    """Build the configuration tables, keyed by name, from a parsed document with all required sections."""

    def create_table(name: str, rows: list[tuple]) -> DataFrame:
        schema = StructType.fromDDL((SCHEMAS | PRESENTATION_SCHEMAS)[name])
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    try:
        return {
            name: create_table(name, rows) for name, rows in _rows(document).items()
        }
    except KeyError as exc:
        raise ConfigurationError(f"The configuration lacks the key {exc}.") from exc
    except (ValueError, TypeError, AttributeError, InvalidOperation) as exc:
        raise ConfigurationError(f"The configuration is malformed: {exc}.") from exc


def _serialize_rule_entries(rows: list[Row]) -> list[dict]:
    def serialize_clause(clause: Row) -> dict:
        values = {key: clause[field] for key, (field, _) in _CLAUSE_KEYS.items()}
        return {
            key: value
            for key, value in values.items()
            if value is not None or key in _REQUIRED_KEYS
        }

    return [
        {
            "_code": row.line_code,
            "row": row.clauses
            and [
                {"query": clause and serialize_clause(clause)} for clause in row.clauses
            ],
        }
        for row in sorted(rows, key=lambda row: row.entry_no)
    ]


def to_documents(tables: Mapping[str, list[Row]]) -> dict[str, dict]:
    """Serialize rows to documents keyed by file name; the inverse of :func:`to_tables`. Missing tables count as empty."""

    def get_rows(name: str, order_by: str | None = None) -> list[Row]:
        return sorted(
            tables.get(name, []), key=lambda row: order_by and row[order_by] or 0
        )

    offices = [
        {"file": {"code": row.office, "raj": row.district}, "inverse": row.consolidated}
        for row in get_rows("offices")
    ]
    lines = [
        (row.block, {"code": row.line_code, "name": row.name, "row": row.line_no})
        for row in get_rows("report_layout")
    ]
    columns = {
        row.name: {"heading": row.heading, "districts": row.districts}
        for row in get_rows("report_columns", "seq")
    }
    return {
        "offices.yaml": {
            "config": {"treasury_files": offices},
            "groups": dict(get_rows("district_groups")),
        },
        "rules.yaml": {"tax": _serialize_rule_entries(get_rows("tax_rules"))},
        "draft_rules.yaml": {
            "draft_tax": _serialize_rule_entries(get_rows("draft_rules"))
        },
        "layout.yaml": {
            **{
                section: [line for line_block, line in lines if line_block == block]
                for section, block in _BLOCKS.items()
            },
            "sums": [
                {"varname": key, "desc": name, "lines": line_nos}
                for key, name, line_nos in get_rows("report_subtotals")
            ],
            "insert": [
                {"varname": row.subtotal_id, "line": row.after_pos}
                for row in get_rows("subtotal_placements", "seq")
            ],
            "divs": {
                row.style: row.markers for row in get_rows("report_styles", "seq")
            },
        },
        "presentation.yaml": {
            "columns": columns,
            "wording": dict(get_rows("report_wording")),
        },
    }


def _require_yaml() -> None:
    if yaml is None:
        raise ConfigurationError("YAML configuration needs the PyYAML package.")


def read_yaml(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Merge a folder's YAML files into one document. Scalars stay strings to preserve leading zeros and exact weights."""
    _require_yaml()

    class TextLoader(yaml.BaseLoader):
        def construct_scalar(self, node: yaml.ScalarNode) -> str | None:
            return (
                None
                if node.style is None and node.value in ("", "~", "null")
                else node.value
            )

    document: dict[str, Any] = {}
    for name in files.list_names(spark, folder):
        if name.endswith((".yaml", ".yml")):
            try:
                sections = (
                    yaml.load(
                        files.read_text(spark, f"{folder}/{name}"), Loader=TextLoader
                    )
                    or {}
                )
            except yaml.YAMLError as exc:
                raise ConfigurationError(f"{name} is not valid YAML: {exc}") from exc
            if duplicate_sections := document.keys() & sections:
                raise ConfigurationError(
                    f"{name} repeats the section {', '.join(sorted(duplicate_sections))}."
                )
            document |= sections
    return document


def write_yaml(
    spark: SparkSession, documents: Mapping[str, Document], folder: str
) -> None:
    """Write each document to a new file. Existing files may have been edited, so they are never overwritten."""
    _require_yaml()

    class LosslessDumper(yaml.SafeDumper):
        def represent_data(self, data: Any) -> yaml.Node:
            if isinstance(data, Decimal):
                return yaml.ScalarNode("tag:yaml.org,2002:float", f"{data:.6f}")
            if isinstance(data, str) and not data.isprintable():
                return yaml.ScalarNode("tag:yaml.org,2002:str", data, style='"')
            return super().represent_data(data)

    for name, document in documents.items():
        text = yaml.dump(
            document,
            Dumper=LosslessDumper,
            allow_unicode=True,
            sort_keys=False,
            default_flow_style=None,
        )
        files.create_text(spark, f"{folder}/{name}", text)

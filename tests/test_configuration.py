"""Tests for loading, importing and validating configuration."""

from decimal import Decimal
from pathlib import Path

import pytest

from levybook import cli
from levybook.configuration import TABLES, Configuration
from levybook.errors import ConfigurationError
from levybook.plans import configuration, daily
from levybook.sources import config_documents
from tests.builders import (
    CONFIGURATION,
    inbox_file,
    record,
    collect_sorted_rows,
    build_statement,
    write_tables,
)

OFFICES_AND_RULES_YAML = """
config:
  treasury_files:
    - {file: {code: 011, raj: 83}}
    - {file: {code: "012", raj: 87}, inverse: false}
    - {file: {code: "013", raj: 18}, inverse: true}
tax:
  - _code: '700'
    row:
      - query: {bd: 0, rd: '0101', rozd: 1, pg: '02', st: '03', raj: 83, coef: 0.55}
      - query: {bd: 1, rd: '0102'}
"""
LAYOUT_YAML = """
etalons: [{code: 800, name: Мито, row: 2}, {code: 700, name: Levy, row: 1}]
footer: [{code: 900, name: Note, row: 1}]
sums: [{varname: all, desc: ALL, lines: [1, 2]}]
insert: [{varname: all, line: 0}]
divs: {double: [0], italic: [0, 1]}
"""


@pytest.fixture
def yaml_folder(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "rules.yaml").write_text(OFFICES_AND_RULES_YAML, encoding="utf-8")
    (tmp_path / "layout.yml").write_text(LAYOUT_YAML, encoding="utf-8")
    return tmp_path


def test_yaml_import_creates_configuration_tables(spark, yaml_folder, out):
    assert cli.main(["import-config", "--yaml", str(yaml_folder), "--config", out]) == 0
    assert collect_sorted_rows(Configuration(spark, out).offices) == [
        ("011", 83, False),
        ("012", 87, False),
        ("013", 18, True),
    ]
    assert collect_sorted_rows(configuration.rule_table(spark, out)) == [
        (1, 1, 1, "700", 0, "0101", "1", "02", "03", 83, Decimal("0.55")),
        (2, 1, 2, "700", 1, "0102", None, None, None, None, 1),
    ]
    assert collect_sorted_rows(configuration.report_skeleton(spark, out)) == [
        ("footer", 1, "900", None, "Note", 1, ""),
        ("main", 1, "700", None, "Levy", 1, ""),
        ("main", 2, None, "all", "ALL", 2, "double italic"),
        ("main", 3, "800", None, "Мито", 1, "italic"),
    ]


def test_reimport_overwrites_configuration_only_when_valid(spark, yaml_folder, out):
    files = [inbox_file(1, "FT0105D1.011", build_statement(record(10_000, "01010203")))]
    tables_dir = write_tables(yaml_folder / "data", statement_files=files)

    def import_and_get_levy(rules_yaml):
        (yaml_folder / "rules.yaml").write_text(rules_yaml, encoding="utf-8")
        exit_code = cli.main(
            ["import-config", "--yaml", str(yaml_folder), "--config", out]
        )
        return (
            exit_code,
            daily.daily_revenue_report(spark, tables_dir, config=out)
            .filter("name = 'Levy'")
            .first()
            .total,
        )

    assert import_and_get_levy(OFFICES_AND_RULES_YAML) == (0, 55)
    assert import_and_get_levy(OFFICES_AND_RULES_YAML.replace("0.55", "0.25")) == (
        0,
        25,
    )
    paths_before = set(Path(out).rglob("*"))
    assert (
        import_and_get_levy(OFFICES_AND_RULES_YAML.replace("012", "011"))
        == import_and_get_levy("tax: [")
        == (1, 25)
    )
    assert set(Path(out).rglob("*")) == paths_before


def test_export_import_round_trip_preserves_tables(spark, data_dir, tmp_path, out):
    pytest.importorskip("yaml")
    assert (
        cli.main(
            ["export-config", "--config", data_dir, "--yaml", f"{tmp_path}/documents"]
        )
        == 0
    )
    assert (
        cli.main(["import-config", "--config", out, "--yaml", f"{tmp_path}/documents"])
        == 0
    )

    def collect_tables(folder):
        """Return each table's rows in order, dropping the columns used only for ordering."""
        config = Configuration(spark, folder)
        tables = [config.table(name) for name in TABLES if config.has(name)]
        return [
            table.orderBy(table.columns[0]).drop("entry_no", "seq").collect()
            for table in tables
        ]

    assert collect_tables(out) == collect_tables(data_dir)


def test_duplicate_key_error_truncates_long_key_list(spark, tmp_path):
    offices = [(f"{office:03d}", 83, False) for office in range(25)]
    with pytest.raises(ConfigurationError, match="office 019 and 5 more"):
        Configuration(spark, write_tables(tmp_path, offices=offices * 2)).validate()


@pytest.mark.parametrize(
    ("right", "wrong", "message"),
    [
        ("0.55", "0.5555555", "weight"),
        ("pg:", "page:", "clause"),
        ("bd: 1, ", "", "clause"),
        ("tax:", "tx:", "'tax'"),
    ],
)
def test_invalid_yaml_is_rejected(spark, yaml_folder, right, wrong, message):
    (yaml_folder / "rules.yaml").write_text(
        OFFICES_AND_RULES_YAML.replace(right, wrong), encoding="utf-8"
    )
    with pytest.raises(ConfigurationError, match=message):
        config_documents.to_tables(
            spark, config_documents.read_yaml(spark, str(yaml_folder))
        )


@pytest.mark.parametrize(
    ("table", "row", "message"),
    [
        ("offices", ("101", 87, False), "office 101"),
        ("report_layout", ("L01", "footer", "Again", 99), "line code L01"),
        ("report_layout", ("L99", "main", "Again", 10), "line number 10 of block main"),
    ],
)
@pytest.mark.parametrize(
    "query",
    [daily.daily_run, daily.daily_revenue_report, configuration.configuration_audit],
)
def test_duplicate_keys_are_rejected(spark, tmp_path, query, table, row, message):
    folder = write_tables(tmp_path, **{table: [*CONFIGURATION[table], row]})
    with pytest.raises(ConfigurationError, match=message):
        query(spark, folder)


@pytest.mark.parametrize(
    "query", [daily.daily_revenue_report, configuration.configuration_audit]
)
def test_missing_table_error_includes_table_name(spark, tmp_path, query):
    with pytest.raises(ConfigurationError, match="lacks offices"):
        query(spark, str(tmp_path))

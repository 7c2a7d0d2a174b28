"""Per-installation report display settings: columns, headings and page labels."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Row

from levybook.errors import ConfigurationError
from levybook.operators.report import (
    REPORT_COLUMNS,
    ReportColumns,
    get_report_districts,
    get_single_district_columns,
)

DEFAULT_LABELS = {
    "title": "Revenue report",
    "run_date": "Prepared on",
    "bank_date": "for bank date",
    "name": "Receipt",
    "contribution": "Social contribution of the day",
}


@dataclass(frozen=True)
class Presentation:
    """Report display settings. ``columns`` maps each column, from left to right, to the districts it sums.

    A column missing from ``headings`` uses its districts as the heading, and ``wording`` overrides entries in
    :data:`DEFAULT_LABELS`. Exchange files and saved tables have one value per district used by any column, in
    order of first appearance, or in ascending order if ``sort_districts`` is set.
    """

    columns: ReportColumns = field(default_factory=lambda: REPORT_COLUMNS)
    headings: Mapping[str, str] = field(default_factory=lambda: {"total": "Total"})
    wording: Mapping[str, str] = field(default_factory=dict)
    sort_districts: bool = False

    def __post_init__(self) -> None:
        if unknown := self.wording.keys() - DEFAULT_LABELS.keys():
            raise ConfigurationError(
                f"There is no wording {sorted(unknown)}; there are {', '.join(DEFAULT_LABELS)}."
            )
        if not all(str(name).isidentifier() for name in self.columns):
            raise ConfigurationError(
                f"The column names {list(self.columns)} must be words without spaces or marks."
            )

    @classmethod
    def of_tables(
        cls, column_rows: Sequence[Row], label_rows: Sequence[Row]
    ) -> "Presentation":
        """Build from ``report_columns`` and ``report_wording`` rows, using the default columns if none are given."""
        if not column_rows:
            return cls(wording=dict(label_rows))
        headings = {
            row.name: row.heading for row in column_rows if row.heading is not None
        }
        return cls(
            {row.name: row.districts for row in sorted(column_rows)},
            headings,
            dict(label_rows),
        )

    @classmethod
    def of_groups(
        cls,
        groups: Iterable[tuple[str, Sequence[int | None]]],
        labels: Mapping[str, str],
    ) -> "Presentation":
        """Build a presentation with one column per named district group, sorted by group name."""
        numbered = {
            f"group_{number}": group
            for number, group in enumerate(sorted(groups), start=1)
        }
        columns = {
            name: [d for d in districts if d is not None]
            for name, (_, districts) in numbered.items()
        }
        return cls(
            columns,
            {name: title for name, (title, _) in numbered.items()},
            labels,
            sort_districts=True,
        )

    @property
    def districts(self) -> list[int]:
        districts = get_report_districts(self.columns)
        return sorted(districts) if self.sort_districts else districts

    @property
    def district_columns(self) -> dict[str, list[int]]:
        """One column per reported district, named after its single-district report column if there is one."""
        names = {
            district: name
            for name, district in get_single_district_columns(self.columns).items()
        }
        return {
            names.get(d, f"district_{d}".replace("-", "minus_")): [d]
            for d in self.districts
        }

    def heading(self, column: str) -> str:
        return self.headings.get(column, " + ".join(map(str, self.columns[column])))

    def term(self, name: str) -> str:
        return self.wording.get(name, DEFAULT_LABELS[name])

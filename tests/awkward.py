"""A small synthetic dataset of edge cases and deliberately malformed records."""

import random
import zipfile
from datetime import date, datetime, time, timedelta

from tests.builders import (
    CONFIGURATION,
    DEFAULT_RECEIVED_AT,
    FIELDS,
    MAY_13,
    MAY_14,
    build_archive,
    clause,
    contributions,
    inbox_archive,
    record,
    build_statement,
)

_OFFICES = ["101", "101", "102", "301", "401", "999"]
_CODES = [
    "11010100",
    "11020400",
    "11020401",
    "11030200",
    "11040100",
    "11050300",
    "11050100",
    "11060100",
    "11070100",
]
_AMOUNTS = [0, 1, 50, 150, 250, 250, 1001, 7000, 123456700, 999999999999]
_BAD_AMOUNTS = [
    b"",
    b"12.50",
    b"1 000",
    b"- 5",
    b"+",
    b"12\n",
    b"\t12",
    b"1_0",
    b"1e3",
    b"\xb2",
    b"12\0",
]


def _build_configuration() -> dict[str, list[tuple]]:
    extra_rows = {
        "offices": [("501", 7, True), (" 01", 83, False)],
        "tax_rules": [
            (
                10,
                "L01",
                [
                    None,
                    clause(None, "1107"),
                    clause(0, None),
                    clause(0, "1101", "1", "01"),
                ],
            ),
            (
                11,
                "L09",
                [
                    clause(0, "1107", district=99),
                    clause(2, "1101", coef="0"),
                    clause(1, "1101", article=""),
                ],
            ),
            (12, "L10", [None]),
            (-1, "L11", []),
        ],
        "draft_rules": [
            (1, "L01", [clause(0, "1101", "1", "01", coef="2")]),
            (2, None, [clause(0, "1102")]),
            (3, "L02 ", None),
            (
                4,
                "L05",
                [
                    None,
                    clause(None, None),
                    clause(3, "110", "x", "1", "001", 99),
                    clause(0, "1103\n"),
                ],
            ),
            (5, "NEW", [clause(1, "1105", coef="0.333333")]),
            (6, None, []),
        ],
        "report_layout": [
            ("L09", "main", ' <b>"R&amp;D"</b> 100%s \\1 ', 5),
            ("L10", "main", "Ґанок ₂ é 🙂\r\nsecond line", 90),
            ("L11", "main", "", 95),
            ("L12", "main", "  ", 96),
            ("F02", "footer", "</td></tr></table>", 5),
        ],
        "report_subtotals": [
            ("odd", "ODD", [5, 5, None, 11, 90]),
            ("void", "VOID", []),
            ("spare", "SPARE", [None]),
        ],
        "subtotal_placements": [
            (0, "odd", 3),
            (5, "void", 3),
            (6, "odd", -1),
            (7, "lost", 0),
            (8, "state", 12),
        ],
        "report_styles": [
            (0, 'a"b', [1, 1, None, -1]),
            (9, "never", [-2, 2147483647]),
            (10, "unused", []),
        ],
        "district_groups": [
            ("both", [83, 87, 83, None]),
            ("other", [87, 55, 99]),
            ("none", []),
        ],
    }
    return {
        name: CONFIGURATION.get(name, []) + rows for name, rows in extra_rows.items()
    }


def _generate_ledger(rng: random.Random) -> list[tuple]:
    start_dates = [
        date(2023, 2, 20),
        date(2023, 9, 1),
        date(2023, 12, 25),
        date(2024, 2, 25),
        date(2024, 6, 25),
    ]
    days = [
        start + timedelta(n)
        for start in [*start_dates, date(2024, 8, 27), date(2024, 9, 7)]
        for n in range(12)
    ]
    codes = [*_CODES, *_CODES, "41300700", None, "", "110101", " 1101010", "11О10100"]
    rows = []
    for statement_id in range(-5, 250):
        day = rng.choice(days)
        received_at = datetime.combine(day, time()) + timedelta(
            hours=rng.choice([-1, 0, 20, 35, 36, 48, 400])
        )
        office = rng.choice(_OFFICES)
        budget = rng.choice([0, 0, 1, 1, 2])
        for record_no in rng.sample(
            [1, 2, 3, 4, 5, 63, 64, 65, 4096, 70000], rng.randint(1, 10)
        ):
            amount = (
                rng.choice(_AMOUNTS) * rng.choice([1, 1, 1, -1])
                if rng.random() > 0.05
                else None
            )
            bank_date = day if rng.random() > 0.05 else None
            section = rng.choice(["1", "1", "3", "3", "4", " ", None])
            code = rng.choice(codes)
            rows.append(
                (
                    statement_id,
                    record_no,
                    bank_date,
                    office,
                    budget,
                    section,
                    code,
                    amount,
                    received_at,
                )
            )
    rows += (
        rng.sample(rows, 150)
        + [next(row for row in rows if all(row) and row[3] == "101")] * 600
    )
    rng.shuffle(rows)
    return rows


def _generate_statement_files(rng: random.Random) -> list[tuple]:
    def generate_records() -> list[bytes]:
        codes = [*_CODES, "1101\xe9100", " " * 8]
        sections = "1334 \xc3"
        return [
            record(
                rng.choice(_AMOUNTS) * rng.choice([1, 1, -1]),
                rng.choice(codes),
                rng.choice(sections),
                n == 2,
            )
            for n in range(rng.choice([0, 1, 5, 12]))
        ]

    valid = build_statement(record(250), record(b"+0007   "), record(b"-0"))
    edge_case_contents = [
        *[
            b"",
            b"\x1a",
            valid[:11],
            valid[:31],
            valid[:100],
            valid[:257],
            valid[:-2],
            valid[:-1],
            b"plain text " * 9,
        ],
        *[
            build_statement(record(1), record(bad_amount, deleted=True))
            for bad_amount in _BAD_AMOUNTS
        ],
        build_statement(record(b"x"), record(5), count=4_000_000_000),
        build_statement(record(5), record(b"beyond the count"), count=1),
        build_statement()[:200],
        build_statement(record(5), record_length=40),
        build_statement(record(5), record_length=0),
        build_statement(*[record(99)] * 226, record_length=41, fields=()),
        build_statement(
            record(5),
            fields=[("ELEVENBYTES", 200), ("a\0hidden", 0), ("\xc4 ", 3), *FIELDS],
        ),
        build_statement(record(5), fields=[("A", 1), ("\rB", 2), ("C", 3)]),
    ]
    files = [
        (f"bad-{n}", "FT0105D1.101", content)
        for n, content in enumerate(edge_case_contents)
    ]
    edge_case_names = [
        "a.b",
        "ev.83",
        "_T0105D1.101",
        "ft0105d1.101",
        "🙂\n0105D1.101",
        "FT٠105D1.101",
        "FT0105D1.101\n",
    ]
    edge_case_names += [
        "FT0102U1.101",
        "FT0102T1.101",
        "FT010_51.101",
        "FT0105ı1.101",
        "FT0115D1.101",
        "FT0105D1. 01",
    ]
    files += [("names", name, valid) for name in edge_case_names]
    files += [("empty", "FT010CV1.401", build_statement())]
    for number in "12345":
        for _ in range(40):
            name = f"FT{rng.choice('00112')}{rng.choice('0112')}0{rng.choice(['5D', '5E', 'BF'])}{number}"
            content = (
                valid if rng.random() < 0.25 else build_statement(*generate_records())
            )
            files.append(
                (
                    rng.choice(["east", "west"]),
                    f"{name}.{rng.choice(_OFFICES)}",
                    content,
                )
            )

    content_by_path = {(folder, name): content for folder, name, content in files}
    file_ids = rng.sample(range(-500, 500), len(content_by_path))
    arrival_times = {
        "5D": [DEFAULT_RECEIVED_AT, datetime(2024, 5, 14, 12)],
        "BF": [DEFAULT_RECEIVED_AT, datetime(2024, 11, 15, 8)],
    }
    return [
        (
            file_id,
            folder,
            name,
            rng.choice(arrival_times.get(name[5:7], [DEFAULT_RECEIVED_AT])),
            content,
        )
        for file_id, ((folder, name), content) in zip(file_ids, content_by_path.items())
    ]


def _build_archives() -> list[tuple]:
    uncompressed = build_archive(
        ("a.101", contributions(12345)),
        ("b.999", contributions(54321)),
        compression=zipfile.ZIP_STORED,
    )
    valid = [
        build_archive(
            ("a.101", contributions(10000, 2550)),
            ("день/b.301", contributions(-500, 200)),
            ("d.999", b"junk"),
        ),
        build_archive(
            ("day/", b""),
            ("a.101", contributions(1)),
            ("a.101", contributions(2, b"x", count=1)),
            ("102", b""),
        ),
        build_archive(
            ("c.401", contributions(7, 8, record_length=79)),
            ("c.102", contributions(record_length=0)[:12]),
        ),
        build_archive(("long.101", contributions(*range(30_000), record_length=97))),
        build_archive(),
        uncompressed.replace(b"54321", b"54320"),
    ]
    invalid = [
        *[
            b"",
            b"not a zip",
            uncompressed[:-30],
            uncompressed.replace(b"12345", b"12346"),
        ],
        build_archive(("a.101", b"short"), ("b.101", contributions(5))),
        build_archive(("a.101", contributions(5, record_length=78))),
        build_archive(("a.101", contributions(5, 6)[:-2])),
        build_archive(("a.101", contributions(b"x", count=4_000_000_000))),
        *[
            build_archive(("a.101", contributions(5, bad_amount)))
            for bad_amount in _BAD_AMOUNTS
        ],
    ]
    dated_archives = [(content, MAY_13) for content in valid + invalid] + [
        (build_archive(("a.101", contributions(70, -70))), MAY_14),
        (build_archive(("a.101", contributions(-40))), date(2024, 11, 15)),
        (b"", date(2024, 12, 31)),
        (valid[0], date(2024, 7, 7)),
    ]
    return [
        inbox_archive(archive_id, content, day)
        for archive_id, (content, day) in enumerate(dated_archives)
    ]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        **_build_configuration(),
        "ledger_records": _generate_ledger(rng),
        "statement_files": _generate_statement_files(rng),
        "contribution_archives": _build_archives(),
    }

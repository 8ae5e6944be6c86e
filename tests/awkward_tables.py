"""Synthetic input tables covering edge cases such as ties, nulls and malformed text."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricetide.schemas import FEED_COLUMNS
from tests.support import parse_utc

SHOE_EMOJI = "\N{ATHLETIC SHOE}"
# Sorts before SHOE_EMOJI by code point, but after it in UTF-16.
FULLWIDTH_Z = "\N{FULLWIDTH LATIN SMALL LETTER Z}"

# Maps each column to (typical values, edge-case values).
_COLUMN_VALUES = {
    "snapshot_date": (
        [
            str(date(2024, 1, 1) + timedelta(weeks=week))
            for week in (*range(9), 10, 16, 17)
        ],
        [
            None,
            "2024-1-8",
            " 2024-01-15 ",
            "2024-01-16",
            "2024-02-30",
            "08/01/2024",
            "None",
            "",
        ]
        + ["2024", "2024-01-08 junk", "2024-01-08\n", "\t2024-01-08", "2023-12-31"],
    ),
    "country_code": (
        ["US", "US", "DE", "NZ", "NA"],
        [None, "us", "", "EG", "A-B", SHOE_EMOJI, FULLWIDTH_Z],
    ),
    "sku": (
        [*(f"S{i}" for i in range(24)), "GC0000000-000"],
        [None, "", "s1", "S1 ", "it's 100%", SHOE_EMOJI, FULLWIDTH_Z],
    ),
    "product_name": (
        [f"Model {i}" for i in range(20)],
        [None, "", " ", "MODEL  1", 'A "quoted", name', "Back\\slash\\", "Line\nbreak"]
        + ["Carriage\rreturn", "Both\r\nends", '"', "#1", " Lead", "A" * 5_000],
    ),
    "category": (
        [
            "FOOTWEAR",
            "APPAREL",
            "FOOTWEAR",
            None,
            "Footwear",
            "EQUIPMENT",
            "",
            SHOE_EMOJI,
            "null",
            "*",
        ],
        [None, None, None, ""],
    ),
    "subcategory": (
        ["Running Shoes", "Trail Shirt", "Cap", f"{SHOE_EMOJI} Shoes", FULLWIDTH_Z],
        [
            None,
            "",
            " ",
            "running\xa0shoes",
            "Runing Shoes",
            "Runing Shoe",
            "Runnign Shoes",
            "Cup",
        ]
        + ["Caps", "a", "b", "ab", "x Shoes", " Trail\n Shirt "],
    ),
    "gender_segment": (
        [
            "MEN",
            "WOMEN",
            "MEN|WOMEN",
            " WOMEN|MEN ",
            "BOYS",
            "men",
            "UNISEX",
            None,
            "MEN\t",
            "",
        ],
        ["GIRLS", "MEN|BOYS", " BOYS"],
    ),
    "currency": (
        ["USD", "USD", "EUR", "NZD", "NAD"],
        [None, "", " eur ", "usd", "USD\t", "EGP", "CAD", "NEG", "NIL"],
    ),
    "price_local": (
        ["100", "100.0", "100", "80", "59.99", "120", "500", "20"],
        [
            None,
            "None",
            "none",
            " None",
            "",
            "0",
            "-5",
            " 70 ",
            "1e2",
            "1.5E+1",
            ".5",
            "7.",
            "+3",
        ]
        + [
            "99999.99994",
            "99999.99995",
            "100000",
            "1e14",
            "1e400",
            "0.00005",
            "0.00004",
        ]
        + ["59,99", "$5", "NaN", "Infinity", "12d", "0x10", "1_0", "5\n", "\t5", "."]
        + ["\N{ARABIC-INDIC DIGIT THREE}"],
    ),
    "sale_price_local": (
        [None, "None", None, "None", "80", "64", "50", "130"],
        ["0", "-1", "-0", " 40 ", "sold out", "", "4e1", "200000"],
    ),
    "discount_pct": (
        ["0", "20.0", "21", "19", "50"],
        [None, "None", "30%", "nan", "-inf", "1e1"],
    ),
    "size_count": (["10", "4", "1"], [None, "0", "one size", "12d"]),
    "available_size_count": (["0", "1", "4", "7.0", "10"], [None, "-1", "99"]),
    "record_source": (["api", "page", "Partner", None], ["", SHOE_EMOJI, FULLWIDTH_Z]),
}
_COLUMN_DEPENDENCIES = {
    **dict.fromkeys(
        ("product_name", "category", "subcategory", "gender_segment"), "sku"
    ),
    "currency": "country_code",
}

_RATES = {
    "EUR": 1.25,
    "NZD": 0.6,
    "nzd": 0.65,
    " CAD ": 0.75,
    "EGP": 0.0,
    "NEG": -2.0,
    "NIL": None,
    "usd": None,
    "JPY": 0.007,
}

_PAYLOADS = [
    ("2024-01-08 23:59:59", '{"rates": {"EUR": 0.8, "NZD": 1.5, "USD": 2, "CAD": -1}}'),
    (
        "2024-01-16 00:00:00",
        '{"base": "USD", "rates": {"EUR": 0.9, " eur ": 0.95, "NAD": 2e1}}',
    ),
    (
        "2024-01-16 00:00:00",
        '{"rates": {"NAD": 18, "EUR": "0.7", "NZD": null, "CAD": [1]}}',
    ),
    (
        "2024-02-01 12:00:00",
        '{"rates": {"EUR": 1, "EUR": 0.5, "NZD": 2, "NZD": "n/a", "X": true}}',
    ),
    (
        "2024-02-02 12:00:00",
        '{"meta": {"rates": {"EUR": 9}}, "rates": {"A": {"b": 1, "b": 2}}}',
    ),
    ("2024-03-01 08:00:00", '{"rates": {"EUR": 0.4}}'),
    (
        "2024-03-01 08:00:00",
        ' {"rates": {"EUR": 0.85, "eur": 0.5, "NZD": 1.6, "": 3, "a,\\"b\\"\\n": 4, "EGP": 0, '
        '"NEG": -3, "\\u0043AD": 1.25, "back\\\\": 7}}\n',
    ),
    ("2024-03-02 08:00:00", '{"rates": {"EUR": 0.1}} trailing'),
    ("2024-03-02 09:00:00", '{"rates": {"EUR": 0.1}}, {"end": 0}] '),
    ("2024-03-03 08:00:00", '{"rates": {"EUR": 0.1}, "base": "US'),
    ("2024-03-04 08:00:00", '{"rates": {"EUR": 0.1}'),
    ("2024-03-05 08:00:00", "{'rates': {'EUR': 0.1}}"),
    ("2024-03-06 08:00:00", '[{"rates": {"EUR": 0.1}}]'),
    ("2024-03-07 08:00:00", '{"rates": "{\\"EUR\\": 0.1}"}'),
    ("2024-03-08 08:00:00", '{"rates": [{"EUR": 0.1}]}'),
    ("2024-03-09 08:00:00", '{"Rates": {"EUR": 0.1}}'),
    ("2024-03-10 08:00:00", '{"rates": {}}'),
    ("2024-03-11 08:00:00", "<html>Back shortly</html>"),
    ("2024-03-12 08:00:00", ""),
    ("2024-03-13 08:00:00", None),
]

_FEED_FILES = {
    "market_US.csv": FEED_COLUMNS,
    "Market-DE [1] 50%+{a}.csv": FEED_COLUMNS[::-1],
    "market_NZ.csv": FEED_COLUMNS[:-1],
    "market_broken.csv": FEED_COLUMNS,
    "market_TR.CSV": FEED_COLUMNS,
    "old.csv/market_US.csv": FEED_COLUMNS,
}
_MALFORMED_RECORDS = [
    "",
    " ",
    "a,b",
    "," * 14,
    '"open' + "," * 13,
    '7" tall' + "," * 13,
]
_MALFORMED_RECORDS += [
    '"a"b' + "," * 13,
    "two\nlines" + "," * 13,
    "," * 13 + "\n",
    "x" * 9_000,
]
_OTHER_FILES = {
    "market_empty.csv": ("sku,SKU_2,unused \r", []),
    "market_crlf.csv": ("sku,currency\r", ["a,USD", '"b\r\nc",EUR']),
    "market_marked.csv": ("\N{BYTE ORDER MARK}sku,currency", ["a,USD"]),
    "market_typed.csv": (
        " Sku,whole,mixed,day,loose day,long,a.b`c",
        ["a,+7,1,2024-01-08,2024-1-8,1234567890123456789,", 'b,7,-0.0,,2024-01-08,1,""']
        + ["c,-007, 0 ,2024-02-29,,2,x"],
    ),
    "market_twice.csv": ("sku,SKU,sku", ["a,b,c"]),
    "market_unnamed.csv": ("sku,,price_local", ["a,b,5"]),
    "market_one.csv": ("sku", ["a", "", '""', " "]),
    "market_x y.csv": ("sku", ["a"]),
    "market_x-y.csv": ("sku", ["b"]),
    "_under.csv": ("sku,currency", ["a,USD"]),
    ".csv": ("sku", ["a"]),
    "blank.csv": ("", ["a", "a,b"]),
    "notes.txt": ("Replaced every Monday", []),
}


def write(output_dir: Path, with_rows: bool = True) -> str:
    """Write all input tables to ``output_dir`` as Parquet and return its path."""
    for name, table in _generate_tables(random.Random(7)).items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    feed = [_generate_feed_row(rng) for _ in range(2_500)]
    updates = [
        {
            "update_id": update_id,
            "delivered_at": parse_utc("2024-03-04 22:30")
            + timedelta(minutes=30 * rng.randrange(8)),
            **_generate_feed_row(rng),
            **({"snapshot_date": "2024-05-06"} if update_id % 4 == 0 else {}),
            **({"sku": "NEW"} if update_id % 30 == 0 else {}),
        }
        for update_id in range(900)
    ]
    updates += rng.choices(updates, k=200)
    rng.shuffle(updates)

    files = dict(_OTHER_FILES)
    for name, columns in _FEED_FILES.items():
        files[name] = ",".join(columns), [
            _to_csv_record(row, columns) for row in rng.sample(feed, 250)
        ]
    files["market_broken.csv"][1][100:100] = _MALFORMED_RECORDS
    files["market_broken.csv"][1].append("last,record")
    records = [(name, text) for name, (_, texts) in files.items() for text in texts]

    def sample_filter(options: list) -> list | None:
        return None if rng.random() < 0.2 else rng.choices(options, k=rng.randrange(5))

    categories = _COLUMN_VALUES["category"][0]
    genders = ["MEN", "WOMEN", "KIDS", "OTHER", "men", None]
    return {
        "raw_prices": pa.Table.from_pylist(feed + rng.choices(feed, k=200)),
        "price_updates": pa.Table.from_pylist(updates),
        "market_files": _make_table(
            "file_name header_line",
            [(name, header) for name, (header, _) in files.items()],
        ),
        "market_file_records": _make_table(
            "record_id file_name record_text",
            [(3 * i, *row) for i, row in enumerate(records)],
        ),
        "fx_rates": _make_table("currency_code to_usd_rate", list(_RATES.items())),
        "fx_payloads": _make_table(
            "fetch_id fetched_at payload",
            [
                (i, parse_utc(timestamp), payload)
                for i, (timestamp, payload) in enumerate(_PAYLOADS)
            ],
        ),
        "filter_requests": _make_table(
            "request_id categories genders",
            [
                (i, sample_filter(categories), sample_filter(genders))
                for i in range(150)
            ],
        ),
    }


def _generate_feed_row(rng: random.Random) -> dict[str, str | None]:
    row, indices = {}, {}
    for column, (typical, edge_cases) in _COLUMN_VALUES.items():
        indices[column] = indices.get(
            _COLUMN_DEPENDENCIES.get(column), rng.randrange(len(typical))
        )
        is_edge_case = rng.random() < 0.12
        row[column] = (
            rng.choice(edge_cases)
            if is_edge_case
            else typical[indices[column] % len(typical)]
        )
    return row


def _to_csv_record(row: dict[str, str | None], columns: tuple[str, ...]) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = value == "" or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(row[column]) for column in columns)


def _make_table(column_names: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(column_names.split(), row)) for row in rows])

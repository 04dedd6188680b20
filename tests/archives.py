"""Builders for small test feed archives. All names, addresses and malformed values are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from haulhouse.model.feeds import FEEDS
from haulhouse.operators import mapping

ORDERS_SCHEMA = pa.schema(
    [
        ("o_orderkey", pa.int64()),
        ("o_custkey", pa.int64()),
        ("o_orderstatus", pa.string()),
        ("o_totalprice", pa.float64()),
        ("o_orderdate", pa.timestamp("us")),
    ]
)

LOAD_DATES = [date(2026, 1, day) for day in (1, 5, 12, 13, 18, 20, 31)] + [
    date(2026, 2, day) for day in (1, 8, 9, 20)
]

_NUMBERS = [
    "12",
    "12.7",
    "480.5",
    "1.005",
    ".5",
    "12.",
    "+75",
    "1.25e3",
    " 7\t",
    "0.004",
    "99999999.994",
    "3e9",
]
_BAD_NUMBERS = [
    "0",
    "-0",
    "-0.004",
    "-1.005",
    "99999999.995",
    "NaN",
    "Infinity",
    "12d",
    "1,250.00",
    "",
    " ",
    "0x1F",
]
_TIMES = [
    "2026-01-04",
    "2026-01-12 00:00",
    "2026-01-17T23:30:00-05:00",
    "2026-01-31 23:59:59.999Z",
    "2026-02-01T01:00:00+02:00",
    " 2026-02-08 10:00:00\n",
    "2026-02-19 08:15:00.25",
]
_EDGE_CASE_TIMES = [
    "1999-12-31T23:00:00-05:00",
    "2000-01-01",
    "1995-01-01T00:30:00+01:00",
    "2035-12-31 23:59:59",
    "2026-02-30 08:00:00",
    "2026-1-5",
    "2026-01-05 10",
    "2026-01-05 10:00Z",
    "2026-01-05 24:00:00",
    "2/7/2026 9:30",
    "02/07/2026",
    "13/7/2026",
    "2/30/2026",
    "TBD",
    "",
]
_TEXTS = [
    "ash",
    " Ash ",
    "port ash-VALE",
    "a\t",
    "",
    "  ",
    'say "hi", \\ twice',
    "two\nlines\r\nor three\r",
]
_TEXTS += ["é", "e\u0301", "～", "\U0001f69a", "N/A", "#1", '"']
_ADDRESSES = [
    "1 Elm Rd, Ashby, AB 01234",
    " 1 Elm Rd, Ashby, AB 01234 ",
    "2 Oak St, Port Ash, CD 99999-0001",
    "Dock 3, 5 Fir Way, Zoë, AB 12345",
    "9 Yew Ave, Ashby, CD 55555",
    "1 Elm Rd, Ashby, AB 01234\n",
    "7 Elm Rd, Ashby, ab 01234",
    "Depot 4",
    "N/A",
    "",
]
_SAMPLE_VALUES_BY_TRANSFORM = {
    mapping.ID: ([-1, 0, *range(901, 925), 2**40, 2**63 - 1], []),
    mapping.IDENTIFIER: (
        ["x1", " X1 ", "X2", "x3", "X4", "X5", "n/a"],
        ["", " ", "x1\t", "é9"],
    ),
    mapping.DECIMAL: (_NUMBERS, _BAD_NUMBERS),
    mapping.INTEGER: (_NUMBERS + ["01118", "2147483647.9", "2147483648"], _BAD_NUMBERS),
    mapping.TIMESTAMP: (_TIMES, _EDGE_CASE_TIMES),
    mapping.DATE: (_TIMES, _EDGE_CASE_TIMES),
    mapping.FLAG: (["TRUE", "f", " no\t", "Y", "0.0", "-2"], ["maybe", "", "NaN"]),
    mapping.EMAIL: (
        ["a@x.example", " A@X.example", "b@x.example", "c@x.example", "d@x.example"],
        ["none", ""],
    ),
}


def generate_edge_case_rows(
    seed: int = 7, rows_per_feed: int = 90
) -> dict[str, list[dict]]:
    """Generate rows over very few keys and dates, so that ties, duplicates, nulls and late rows are common."""
    rng = random.Random(seed)

    def generate_value(feed_name: str, entry: mapping.MappingEntry) -> object:
        common_values, edge_cases = (
            _words(entry)
            if entry.transform.vocabulary
            else _SAMPLE_VALUES_BY_TRANSFORM.get(entry.transform, (_TEXTS, []))
        )
        if entry.source.endswith(("_point", "_location")):
            common_values = _ADDRESSES
        elif entry.source == "phone":
            common_values = [
                "555-0100",
                "(555) 01 00",
                "555-0101",
                "55-0102",
                "55-0102",
                "n/a",
            ]
        elif feed_name.endswith("_shipment") and entry.source.endswith("shipment_id"):
            common_values = (
                common_values[:19]
                if feed_name == "internal_shipment"
                else common_values[17:]
            )
        draw = rng.random()
        return (
            None
            if draw < 0.06
            else rng.choice(edge_cases if edge_cases and draw < 0.25 else common_values)
        )

    tables = {}
    for name, feed in FEEDS.items():
        rows = [
            {entry.source: generate_value(name, entry) for entry in feed.mapping}
            | {"batch_date": rng.choice(LOAD_DATES)}
            for _ in range(rows_per_feed)
        ]
        tables[name] = [*rows, *rows[::9], {"batch_date": LOAD_DATES[0]}]
    prices = [None, 1.005, -2.675, 1e7, 1e8, float("nan"), float("inf")]
    tables["orders"] = [
        {
            "o_orderkey": -1 - index,
            "o_custkey": rng.choice([None, -1, 5]),
            "o_orderstatus": rng.choice([None, "C", "c", "F "]),
            "o_totalprice": price,
            "o_orderdate": rng.choice([None, datetime(2024, 2, 29, 23, 59, 59)]),
        }
        for index, price in enumerate(prices * 2)
    ]
    return tables


def _words(entry: mapping.MappingEntry) -> tuple[list[str], list[str]]:
    spellings = [
        *entry.transform.vocabulary.words,
        *entry.transform.vocabulary.variants,
    ]
    return [*spellings, *map(str.lower, spellings)], [f" {spellings[0]}", "Other", ""]


def write_archive(
    output_dir: Path, tables: Mapping[str, Sequence[dict]], base: Path | None = None
) -> str:
    """Write all feeds and the orders table, appending the given rows to those of ``base``. Missing values are null."""
    schemas = {"orders": ORDERS_SCHEMA}
    for name, feed in FEEDS.items():
        fields = [
            (column, pa.int64() if dtype == "bigint" else pa.string())
            for column, dtype in feed.raw_columns.items()
        ]
        schemas[name] = pa.schema([*fields, ("batch_date", pa.date32())])
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.items():
        file_name = f"raw_{name}.parquet" if name in FEEDS else f"{name}.parquet"
        base_rows = pq.read_table(base / file_name).to_pylist() if base else []
        pq.write_table(
            pa.Table.from_pylist([*base_rows, *tables.get(name, ())], schema),
            output_dir / file_name,
        )
    return str(output_dir)

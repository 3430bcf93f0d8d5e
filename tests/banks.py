"""Small bank datasets for tests. All names, addresses and tokens are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlens.schema import (
    MASTER_TABLES,
    MESSAGE_FIELDS,
    MONEY,
    TABLES,
    TIME,
    Field,
    TableSpec,
)

NOON = datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
_DEFAULT_VALUES = {"bigint": 1, "string": "x", TIME: NOON, MONEY: 10}
_DEFAULT_MESSAGE = {"amount": "10", "txn_timestamp": "2024-03-01 12:00:00"}


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def records(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def csv(table: str, *lines: str, **extra_fields) -> dict:
    return {"target_table": table, "content": "\n".join(lines), **extra_fields}


def _default_value(spec: TableSpec, field: Field) -> object:
    if spec.name == "txn_feed" and field.name in _DEFAULT_MESSAGE:
        return _DEFAULT_MESSAGE[field.name]
    if field.required:
        return field.choices[0] if field.choices else _DEFAULT_VALUES[field.type]
    return field.default if isinstance(field.default, str | bool) else None


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write partial rows to Parquet. Missing keys are numbered from 1; other columns get defaults."""
    spec, rows = TABLES[table], list(rows)
    assert all(set(row) <= set(spec.columns) for row in rows)
    columns = {}
    for field in spec.fields:
        values = [
            row.get(
                field.name,
                row_number if field.name == spec.key else _default_value(spec, field),
            )
            for row_number, row in enumerate(rows, start=1)
        ]
        if field.type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_bank(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all thirteen tables, leaving unspecified ones empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.pop(name, ()))
    assert not tables
    return str(folder)


# Low cardinality forces key collisions. Ids include zero; amounts and times are boundary values.
_ID_RANGES = {
    "customer_id": range(-3, 90),
    "account_id": range(-3, 130),
    "card_id": range(-3, 40),
    "merchant_id": range(-3, 25),
    "branch_id": range(0, 6),
    "transaction_id": range(-50, 4_000),
}
_AMOUNTS = (
    "0 -0.01 -700 0.01 0.05 100 499.99 500 20000 50000 50000.01 100000 -100000".split()
)
# Midnight, the end of the night window, a DST gap and overlap in New York, and a pre-epoch time.
_BASE_TIMESTAMPS = (
    datetime(2024, 1, 31, 23, 59, 30),
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 4, 30, 23, 50),
    datetime(2024, 6, 1, 4, 59, 59),
    datetime(2024, 11, 3, 1, 55),
    datetime(1969, 12, 31, 23, 58),
)
_OFFSETS = (0, 0, 0, 1, 59, 60, 299, 300, 899, 900, 901, 3_599, 3_600, 86_400, 86_401)
_TEXT_BY_COLUMN = {
    "merchant_city": (
        "Unknown",
        "unknown",
        "Outside India",
        "Ashby",
        "Ashby ",
        "Brill",
        "",
    ),
    "merchant_category_code": ("5411", "5814", "4111", " 5411", "05411", "7011"),
    "currency": ("INR", "EUR", "₹"),
    "alert_type": ("velocity", "geo_anomaly", "suspicious_amount", "VELOCITY"),
    "txn_raw_json": (
        '{"terminal":{"entry":"chip"},"auth":{"code":"00"}}',
        ' {"auth":{"code":5},"terminal":{"entry":"caf\\u00e9"}}\n',
        '{"terminal":null,"auth":{"code":"null"}}',
        '{"terminal":[{"entry":"tap"}],"auth":{"code":""}}',
        '{"Terminal":{"entry":"tap"},"auth":7}',
        '{"terminal":{"entry":"tap"}} tail',
        '{"terminal":{"entry":"tap"},}',
        "{'terminal':{'entry':'tap'}}",
        '[{"terminal":{"entry":"tap"}}]',
        '{"a":1,"a":2}',
        *("null", '"text"', "1e400", "", " ", "NaN", "01", "1,2", '"a\tb"'),
    ),
}
_GENERIC_TEXT = ("", " ", "null", "a", "A", "a ", "é", "é", "ß", "名前", "😀")
# Deliberately malformed values, each close to a valid format.
_INVALID_TEXT = {
    "bigint": ("+1", " 1", "1.0", "1e3", "٣", "9" * 19, "-"),
    "boolean": ("true", "2", "1 "),
    "date": ("2023-02-29", "0999-12-31", "2024-1-1", "2024-01-01 00:00:00"),
    TIME: (
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:60",
    ),
    MONEY: ("1.234", "1.", ".5", "1e3", " 1", "9" * 17, "NaN", "1\r"),
    "decimal(5,2)": ("1000", "1.234"),
}
_EDGE_TEXT = {
    "bigint": ("007", "-0"),
    "date": ("1000-01-01", "1582-10-10", "9999-12-31"),
    TIME: ("1000-01-01 00:00:00", "2024-03-10 02:30:00", "9999-12-31 23:59:59"),
    MONEY: ("-0.5", "007", "9" * 16 + ".99"),
}


class _EdgeCaseBankGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def id(self, name: str) -> int:
        """Return a skewed random id: a third are 0, and a few are orphaned foreign keys."""
        ids = _ID_RANGES.get(name, _ID_RANGES["account_id"])
        return (
            0 if self.chance(1 / 3) else self.random.randrange(ids.start, ids.stop + 3)
        )

    def time(self) -> datetime:
        choice = self.random.choice
        return choice(_BASE_TIMESTAMPS) + timedelta(
            0, choice(_OFFSETS), choice((0, 0, 0, 1, 999_999))
        )

    def value(self, field: Field) -> object:
        choice = self.random.choice
        if not field.required and self.chance(0.1):
            return None
        if field.choices:
            value = choice((field.choices[0], choice(field.choices)))
            variants = (value.upper(), f"{value} ", value.replace("k", "K"), "")
            return choice(variants) if self.chance(0.05) else value
        if field.type == "string":
            if field.unique or field.name in ("device_info", "card_number_hash"):
                return f"v{self.random.randrange(3_000 if field.name == 'device_info' else 150)}"
            return choice(_TEXT_BY_COLUMN.get(field.name, _GENERIC_TEXT))
        if field.type == MONEY:
            return "9" * 16 + ".99" if self.chance(0.002) else choice(_AMOUNTS)
        return {
            "bigint": lambda: self.id(field.name),
            "boolean": lambda: self.chance(0.5),
            "date": lambda: date(1990, 1, choice((1, 2))),
            "decimal(5,2)": lambda: choice(("-1", "50", "999.99")),
            TIME: self.time,
        }[field.type]()

    def stored(self, name: str, keys: Iterable[int]) -> list[dict]:
        spec = TABLES[name]
        rows = [
            {f.name: self.value(f) for f in spec.fields} | {spec.key: key}
            for key in keys
        ]
        self.random.shuffle(rows)
        return rows

    def text(self, field: Field, value: object) -> str | None:
        choice = self.random.choice
        if self.chance(0.02):
            if field.max_length:
                return "😀" * (field.max_length + choice((0, 1)))
            return choice(_INVALID_TEXT.get(field.type, ("",)))
        if self.chance(0.03):
            return choice((None, *_EDGE_TEXT.get(field.type, ())))
        if isinstance(value, datetime):
            return str(value.replace(microsecond=0))
        return (
            None
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )

    def message(self, feed_id: int, txns: list[dict]) -> dict:
        txn = dict(self.random.choice(txns))
        if self.chance(0.5):
            txn["transaction_id"] = self.random.choice((None, *range(5_000, 5_100)))
        payload = {
            f.name: txn[f.name] if f.type == "bigint" else self.text(f, txn[f.name])
            for f in MESSAGE_FIELDS
        }
        return {"feed_id": feed_id, "received_at": self.time(), **payload}

    def file(self, file_id: int) -> dict:
        spec = self.random.choice(MASTER_TABLES)
        fields = [
            field
            for field in spec.fields
            if self.chance(0.8 if field.required else 0.5)
        ]
        fields += [Field("remark"), self.random.choice(spec.fields)][
            : self.random.randrange(3)
        ]
        self.random.shuffle(fields)

        def generate_line() -> str:
            values = [self.value(field) for field in fields]
            # Mix in new ids, some of which reference parent rows imported by other files.
            values = [
                (
                    self.random.randrange(200, 230)
                    if f.type == "bigint" and self.chance(0.4)
                    else original
                )
                for f, original in zip(fields, values)
            ]
            cells = [
                self.text(field, value) or "" for field, value in zip(fields, values)
            ]
            return self.random.choice(["", ",", "\r", *[""] * 30]).join(
                [",".join(cells), ""]
            )

        header = ",".join(field.name for field in fields)
        if self.chance(0.5):
            header = header.replace("card_number_hash", "card_hash", 1)
        lines = [
            generate_line() if self.chance(0.9) else ""
            for _ in range(self.random.randrange(25))
        ]
        return {
            "file_id": file_id,
            "target_table": spec.name if self.chance(0.95) else spec.name.title(),
            "received_at": self.time(),
            "content": "\n".join(
                [header if self.chance(0.97) else "", *lines, *lines[:1]]
            ),
        }

    def tables(self) -> dict[str, list[dict]]:
        tables = {
            name: self.stored(name, _ID_RANGES[TABLES[name].key])
            for name in (
                "customers",
                "branches",
                "accounts",
                "cards",
                "merchants",
                "txns",
            )
        }
        txns = tables["txns"]
        for txn in txns:
            delay = self.random.choice((0, 5, 86_400, 86_400.000001, -200_000))
            txn["created_at"] = txn["created_at"] and txn["txn_timestamp"] + timedelta(
                0, delay
            )
        tables["logins"] = self.stored("logins", range(900))
        tables["fraud_alerts"] = self.stored("fraud_alerts", range(300))
        tables["transaction_labels"] = self.stored(
            "transaction_labels", range(-60, 4_100, 3)
        )
        tables["transfers"] = self.stored("transfers", range(500))
        transfer_txns = [
            t
            for t in txns
            if t["transaction_type"] == "transfer" and t["related_account_id"]
        ]
        for transfer, txn in zip(
            tables["transfers"], self.random.choices(transfer_txns, k=100)
        ):
            transfer["from_account"], transfer["amount"] = (
                txn["account_id"],
                txn["amount"],
            )
            transfer["to_account"] = txn["related_account_id"]
            transfer["transfer_timestamp"] = txn["txn_timestamp"]
        cycle_accounts = range(-2, 4)
        for transfer in tables["transfers"][-250:]:
            transfer.update(
                zip(
                    ("from_account", "to_account"),
                    self.random.choices(cycle_accounts, k=2),
                )
            )
        feed = [self.message(feed_id, txns) for feed_id in range(900)]
        files = [self.file(file_id) for file_id in range(150)]
        tables["txn_feed"] = self.random.sample(feed + feed[:60], 960)
        tables["import_files"] = self.random.sample(files + files[:10], 160)
        attempts = self.stored("login_feed", range(800, 1_300))
        for attempt in attempts[:90]:
            name = self.random.choice(("customer_id", "login_time", "ip_address"))
            attempt[name] = (
                "é" * self.random.choice((45, 46)) if name == "ip_address" else None
            )
        tables["login_feed"] = attempts + attempts[::7]
        return tables


def write_edge_case_bank(folder: Path, seed: int = 1) -> str:
    """Write a bank dataset with nulls, ties, orphaned rows, boundary values and skewed keys."""
    return write_bank(folder, **_EdgeCaseBankGenerator(seed).tables())

"""Declarative schemas and constraints for the bank's tables.

Readers get their column types from these specs, and all load and integrity checks are derived from
them, so adding a constraint only requires a new entry.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

MONEY = "decimal(18,2)"
TIME = "timestamp_ntz"

# Sentinel default for audit columns: the time the row's source file or message was received.
LOAD_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` makes it a foreign key to that table; nulls are exempt."""

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    choices: tuple[str, ...] = ()
    is_json: bool = False
    parent: str | None = None
    default: object = None

    @property
    def is_typed_text(self) -> bool:
        """Whether the feed sends this column as a string that may be unparseable or too long."""
        return self.type in (MONEY, TIME) or self.max_length is not None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key, generated on load if `auto_key`.

    Event tables are partitioned by the date of `event_time` and sorted by `actor` within each date.
    """

    name: str
    fields: tuple[Field, ...]
    auto_key: bool = False
    event_time: str | None = None
    actor: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def refers_to(self, parent: TableSpec) -> bool:
        return any(field.parent == parent.name for field in self.fields)


CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", "bigint", required=True),
        Field("first_name", max_length=100),
        Field("last_name", max_length=100),
        Field("email", max_length=255, unique=True),
        Field("phone", max_length=20),
        Field("date_of_birth", "date"),
        Field("created_at", TIME, default=LOAD_TIME),
        Field("updated_at", TIME, default=LOAD_TIME),
    ),
    auto_key=True,
)

BRANCHES = TableSpec(
    "branches",
    (
        Field("branch_id", "bigint", required=True),
        Field("branch_code", max_length=20, unique=True),
        Field("name", max_length=255),
        Field("city", max_length=100),
        Field("state", max_length=100),
        Field("country", max_length=100),
        Field("created_at", TIME, default=LOAD_TIME),
    ),
    auto_key=True,
)

ACCOUNT_TYPES = ("savings", "current", "salary", "loan", "credit")

ACCOUNTS = TableSpec(
    "accounts",
    (
        Field("account_id", "bigint", required=True),
        Field("customer_id", "bigint", required=True, parent="customers"),
        Field("account_number", max_length=30, unique=True),
        Field("account_type", choices=ACCOUNT_TYPES, default="savings"),
        Field("currency", max_length=3, default="INR"),
        Field("opened_date", "date"),
        Field("status", choices=("active", "closed", "frozen"), default="active"),
        Field("branch_id", "bigint", parent="branches"),
        Field("balance", MONEY, default=0),
        Field("created_at", TIME, default=LOAD_TIME),
    ),
)

CARDS = TableSpec(
    "cards",
    (
        Field("card_id", "bigint", required=True),
        Field("account_id", "bigint", required=True, parent="accounts"),
        Field("card_number_hash", required=True, max_length=64),
        Field("card_type", choices=("debit", "credit"), default="debit"),
        Field("scheme", max_length=50),
        Field("expiry_date", "date"),
        Field("status", choices=("active", "blocked", "expired"), default="active"),
        Field("issued_at", "date"),
    ),
    auto_key=True,
)

MERCHANTS = TableSpec(
    "merchants",
    (
        Field("merchant_id", "bigint", required=True),
        Field("merchant_name", max_length=255),
        Field("merchant_category_code", max_length=10),
        Field("city", max_length=100),
        Field("country", max_length=100),
        Field("created_at", TIME, default=LOAD_TIME),
    ),
    auto_key=True,
)

TRANSACTION_TYPES = (
    "debit",
    "credit",
    "transfer",
    "fee",
    "refund",
    "cash_withdrawal",
    "deposit",
    "payment",
)
TRANSACTION_STATUSES = ("success", "failed", "pending", "reversed")
CHANNELS = ("atm", "branch", "pos", "netbanking", "upi", "mobile", "ivr", "api")

TXNS = TableSpec(
    "txns",
    (
        Field("transaction_id", "bigint", required=True),
        Field("account_id", "bigint", required=True, parent="accounts"),
        Field("related_account_id", "bigint"),
        Field("card_id", "bigint", parent="cards"),
        Field("merchant_id", "bigint", parent="merchants"),
        Field("branch_id", "bigint", parent="branches"),
        Field("transaction_type", required=True, choices=TRANSACTION_TYPES),
        Field("amount", MONEY, required=True),
        Field("currency", max_length=3, default="INR"),
        Field("order_id", max_length=100),
        Field("status", choices=TRANSACTION_STATUSES, default="success"),
        Field("channel", choices=CHANNELS, default="mobile"),
        Field("txn_timestamp", TIME, required=True),
        Field("created_at", TIME, default=LOAD_TIME),
        Field("merchant_city", max_length=100),
        Field("merchant_country", max_length=100),
        Field("txn_raw_json", is_json=True),
    ),
    event_time="txn_timestamp",
    actor="account_id",
)

LOGINS = TableSpec(
    "logins",
    (
        Field("login_id", "bigint", required=True),
        Field("customer_id", "bigint", required=True, parent="customers"),
        Field("account_id", "bigint"),
        Field("login_time", TIME, required=True),
        Field("device_info", max_length=512),
        Field("ip_address", max_length=45),
        Field("success", "boolean", default=True),
        Field("location", max_length=255),
    ),
    auto_key=True,
    event_time="login_time",
    actor="customer_id",
)

FRAUD_ALERTS = TableSpec(
    "fraud_alerts",
    (
        Field("alert_id", "bigint", required=True),
        Field("transaction_id", "bigint", parent="txns"),
        Field("account_id", "bigint", parent="accounts"),
        Field("alert_type", max_length=100),
        Field("alert_score", "decimal(5,2)"),
        Field(
            "alert_status",
            choices=("open", "investigating", "closed", "false_positive"),
            default="open",
        ),
        Field("created_at", TIME, default=LOAD_TIME),
        Field("closed_at", TIME),
        Field("investigator", max_length=255),
        Field("notes"),
    ),
    auto_key=True,
)

TRANSFERS = TableSpec(
    "transfers",
    (
        Field("transfer_id", "bigint", required=True),
        Field("from_account", "bigint", required=True),
        Field("to_account", "bigint", required=True),
        Field("amount", MONEY, required=True),
        Field("transfer_timestamp", TIME, required=True),
        Field("status", choices=("success", "failed", "pending"), default="success"),
        Field("created_at", TIME, default=LOAD_TIME),
    ),
    event_time="transfer_timestamp",
    actor="from_account",
)

TRANSACTION_LABELS = TableSpec(
    "transaction_labels",
    (
        Field("transaction_id", "bigint", required=True, parent="txns"),
        Field("is_fraud", "boolean", default=False),
        Field(
            "label_source",
            choices=("investigation", "manual", "model"),
            default="manual",
        ),
        Field("labeled_at", TIME),
    ),
)

# A feed message is a raw transaction: ids are numeric and all other columns are unparsed strings.
MESSAGE_FIELDS = tuple(field for field in TXNS.fields if field.name != "created_at")

TXN_FEED = TableSpec(
    "txn_feed",
    (
        Field("feed_id", "bigint", required=True),
        Field("received_at", TIME, required=True),
        *(
            field if field.type == "bigint" else replace(field, type="string")
            for field in MESSAGE_FIELDS
        ),
    ),
)

# Login messages arrive typed but unvalidated.
LOGIN_FEED = TableSpec(
    "login_feed",
    (*LOGINS.fields, Field("received_at", TIME, required=True)),
    event_time=LOGINS.event_time,
    actor=LOGINS.actor,
)

IMPORT_FILES = TableSpec(
    "import_files",
    (
        Field("file_id", "bigint", required=True),
        Field("target_table", required=True),
        Field("file_name", required=True),
        Field("received_at", TIME, required=True),
        Field("content", required=True),
    ),
)

# Sort keys for event-time order, with the id as a tiebreaker.
TXN_ORDER = ("txn_timestamp", "transaction_id")
LOGIN_ORDER = ("login_time", "login_id")

# In dependency order: parent tables precede the tables that reference them.
STORED_TABLES = (
    CUSTOMERS,
    BRANCHES,
    ACCOUNTS,
    CARDS,
    MERCHANTS,
    TXNS,
    LOGINS,
    FRAUD_ALERTS,
    TRANSFERS,
    TRANSACTION_LABELS,
)

# Tables delivered as CSV files.
MASTER_TABLES = (
    CUSTOMERS,
    ACCOUNTS,
    CARDS,
    MERCHANTS,
    FRAUD_ALERTS,
    TRANSACTION_LABELS,
)

# Maps each target table to the feed that supplies its new rows.
FEEDS = {TXNS.name: TXN_FEED, LOGINS.name: LOGIN_FEED}

# Tables owned by upstream systems; new rows are copied unchanged.
ACTIVITY_TABLES = (LOGINS, TRANSFERS, BRANCHES)

TABLES = {
    spec.name: spec for spec in (*STORED_TABLES, TXN_FEED, LOGIN_FEED, IMPORT_FILES)
}

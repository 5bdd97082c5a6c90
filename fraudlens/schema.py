"""Schemas, keys and validation rules for the stored tables."""

from dataclasses import dataclass, field
from datetime import date

TEXT = "string"
INTEGER = "int"
COORDINATE = "double"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
TIMESTAMP = "timestamp_ntz"
LABEL = "boolean"

# The allowed merchant categories and payment channels.
CATEGORIES = ("CarWash", "Food", "Fuel", "Groceries", "Maintenance", "Parking", "Tolls")
CHANNELS = ("card_present", "in_app", "web")


@dataclass(frozen=True)
class Field:
    """A column definition. `delivered_as` is its name in CSV deliveries, if different."""

    name: str
    type: str = TEXT
    delivered_as: str | None = None

    @property
    def raw_name(self) -> str:
        return self.delivered_as or self.name


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key; foreign keys use parent key names."""

    name: str
    fields: tuple[Field, ...]
    parents: tuple["Table", ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_columns(self) -> list[str]:
        return [f.raw_name for f in self.fields]

    @property
    def raw_ddl(self) -> str:
        return ", ".join(f"{name} {TEXT}" for name in self.raw_columns)


VEHICLES = Table(
    "vehicles",
    (
        Field("vehicle_id"),
        Field("make"),
        Field("model"),
        Field("model_year", INTEGER, delivered_as="year"),
    ),
)
MERCHANTS = Table(
    "merchants",
    (
        Field("merchant_id"),
        Field("merchant_name", delivered_as="name"),
        Field("category"),
        Field("latitude", COORDINATE),
        Field("longitude", COORDINATE),
    ),
)
TXNS = Table(
    "txns",
    (
        Field("txn_id"),
        Field("vehicle_id"),
        Field("merchant_id"),
        Field("txn_ts", TIMESTAMP),
        Field("amount", MONEY),
        Field("latitude", COORDINATE),
        Field("longitude", COORDINATE),
        Field("channel"),
        Field("is_fraud", LABEL),
    ),
    parents=(VEHICLES, MERCHANTS),
)

# Listed in load order, with parent tables first.
STORED_TABLES = (VEHICLES, MERCHANTS, TXNS)

# The warehouse partitions transactions by period start date, then by version.
PERIOD = "txn_period"
VERSION = "txn_version"

FEED_DDL = f"{TXNS.ddl}, received_at {TIMESTAMP}"
CSV_LINES_DDL = "file_id bigint, line_no bigint, line string"
MODEL_TERMS_DDL = (
    "model_name string, term string, mean double, scale double, weight double"
)


@dataclass(frozen=True)
class Check:
    """A named check constraint on one column, in SQL valid in Spark and relational databases."""

    rule: str
    column: str
    condition: str

    @classmethod
    def one_of(cls, column: str, values: tuple[str, ...]) -> "Check":
        if any("'" in value or "\\" in value for value in values):
            raise ValueError(
                f"SQL dialects disagree on quotes and backslashes, as in {values}"
            )
        quoted_values = ", ".join(f"'{value}'" for value in values)
        return cls("allowed_value", column, f"{column} IN ({quoted_values})")


@dataclass(frozen=True)
class ColumnRules:
    """Validation rules for typed values, in addition to not-null checks.

    A model year may be at most one year after `load_date`.
    """

    load_date: date = field(default_factory=date.today)
    parent_key_length: int = 10
    txn_key_length: int = 12
    categories: tuple[str, ...] = CATEGORIES
    channels: tuple[str, ...] = CHANNELS

    @property
    def key_lengths(self) -> dict[str, int]:
        return {
            VEHICLES.key: self.parent_key_length,
            MERCHANTS.key: self.parent_key_length,
            TXNS.key: self.txn_key_length,
        }

    def checks(self, table: Table) -> list[Check]:
        """Return the checks that apply to the columns of `table`."""
        checks = [
            Check("key_length", key, f"LENGTH({key}) <= {max_length}")
            for key, max_length in self.key_lengths.items()
        ]
        max_year = self.load_date.year + 1
        checks += [
            Check(
                "year_range", "model_year", f"model_year BETWEEN 1900 AND {max_year}"
            ),
            Check.one_of("category", self.categories),
            Check.one_of("channel", self.channels),
            Check("positive_amount", "amount", "amount > 0"),
        ]
        return [check for check in checks if check.column in table.columns]

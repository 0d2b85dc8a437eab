"""The warehouse schema: one fact table, eight dimensions and a bridge table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.schemas import KEY_TYPE, MONEY_TYPE

# Maximum lengths of currency codes and names, in characters as stored.
ACRONYM_LENGTH = 3
NAME_LENGTH = 50


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        columns: the declared columns and their types.
        key: the columns that a load uses to detect existing rows.
        required: non-nullable columns in addition to the key.
        parents: maps each foreign key to the table whose ``id`` it references. Loads do not enforce these.
        bookkeeping: internal metadata columns, used by loads and hidden from readers.
        by_month: whether the files are partitioned by the metadata column ``sale_month``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    by_month: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared and metadata columns, plus the ``load_id`` of the load that inserted each row."""
        return {**self.columns, **self.bookkeeping, "load_id": "string"}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the stored schema. A null in a key or required column fails the job."""
        not_null_exprs = {
            name: f"coalesce({name}, raise_error('{self.name}.{name} must not be null'))"
            for name in (*self.key, *self.required)
        }
        casts = (
            f"CAST({not_null_exprs.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in self.stored_columns.items()
        )
        return df.selectExpr(*casts)


_TABLE_DEFINITIONS = (
    Table("currency_dim", {"id": KEY_TYPE, "acronym": "string"}, required=("acronym",)),
    Table("product_type_dim", {"id": KEY_TYPE, "name": "string"}, required=("name",)),
    Table("channel_dim", {"id": KEY_TYPE, "name": "string"}, required=("name",)),
    Table("label_dim", {"id": KEY_TYPE, "name": "string"}, required=("name",)),
    Table(
        "category_dim",
        {"id": KEY_TYPE, "name": "string", "product_type": KEY_TYPE},
        required=("name",),
        parents={"product_type": "product_type_dim"},
    ),
    Table(
        "product_dim",
        {
            "id": "string",
            "title": "string",
            "subtitle": "string",
            "short_description": "string",
            "discount": "boolean",
            "rating": MONEY_TYPE,
            "customizable": "boolean",
            "extended_sizing": "boolean",
            "gift_card": "boolean",
            "jersey": "boolean",
            "nba": "boolean",
            "nfl": "boolean",
            "sustainable": "boolean",
            "url": "string",
            "label": KEY_TYPE,
            "category": KEY_TYPE,
        },
        parents={"label": "label_dim", "category": "category_dim"},
        bookkeeping={"source_file": "string"},
    ),
    Table(
        "product_channel_dim",
        {"channel": KEY_TYPE, "product": "string"},
        key=("channel", "product"),
        parents={"channel": "channel_dim", "product": "product_dim"},
    ),
    Table(
        "color_dim",
        {
            "id": "string",
            "offline_id": "string",
            "short_id": "string",
            "is_main": "boolean",
            "description": "string",
            "color_num": "int",
            "full_price": "bigint",
            "current_price": MONEY_TYPE,
            "in_stock": "boolean",
            "coming_soon": "boolean",
            "best_seller": "boolean",
            "excluded": "boolean",
            "launch": "boolean",
            "member_exclusive": "boolean",
            "pre_build_id": "string",
            "is_new": "boolean",
            "image_url": "string",
            "product": "string",
            "currency": KEY_TYPE,
        },
        required=("offline_id", "short_id", "product"),
        parents={"product": "product_dim", "currency": "currency_dim"},
        bookkeeping={"source_file": "string"},
    ),
    Table(
        "date_dim",
        {"id": KEY_TYPE, "year": "int", "month": "int", "day": "int"},
        required=("year", "month", "day"),
    ),
    Table(
        "sales_fact",
        {
            "id": KEY_TYPE,
            "ticket_id": "bigint",
            "sales": MONEY_TYPE,
            "quantity": "int",
            "currency": KEY_TYPE,
            "date": KEY_TYPE,
            "product": "string",
        },
        required=("sales",),
        parents={
            "product": "color_dim",
            "date": "date_dim",
            "currency": "currency_dim",
        },
        bookkeeping={
            "sale_date": "string",
            "sale_month": "int",
            "source_file": "string",
            "landed_at": "timestamp_ntz",
            "uid_hash": "bigint",
            # Both are null until a resend of the ticket has been applied.
            "original": f"struct<sales {MONEY_TYPE}, quantity int, currency {KEY_TYPE}>",
            "resent": "struct<landed_at timestamp_ntz, source_file string, row_num bigint>",
        },
        by_month=True,
    ),
)

# In load order: parent tables before child tables, with the fact table last.
TABLES = {table.name: table for table in _TABLE_DEFINITIONS}

# Narrow fact table for jobs that only sum sales. Omits the hash columns, which they never read and do not compress.
LEDGER_SALES_FACT = Table(
    "sales_fact",
    {
        "ticket_id": "bigint",
        "sale_date": "string",
        "sales": MONEY_TYPE,
        "quantity": "int",
        "product": "string",
    },
    key=("ticket_id", "sale_date"),
    required=("sales",),
    bookkeeping={"sale_month": "int"},
    by_month=True,
)

# Auxiliary table of input rows rejected by a table's checks or by the CSV parser.
QUARANTINE = Table(
    "quarantine",
    {
        "table_name": "string",
        "source_file": "string",
        "row_num": "bigint",
        "reason": "string",
        "record": "string",
    },
    key=(),
)

# Auxiliary table tracking the landed files that the daily job has already loaded.
LOADED_FILES = Table(
    "loaded_files",
    {"file_path": "string", "landed_at": "timestamp_ntz"},
    key=("file_path", "landed_at"),
)

"""Builders for test input rows. All values are synthetic."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_TABLES, MONEY_TYPE, to_ddl
from tillhouse.sources.csv_format import CsvLayout
from tillhouse.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}


def make_full_id(name: str) -> str:
    """Left-pad a readable name to the standard 36-character ID length."""
    return name.rjust(36, "-")


def make_catalog_row(product: str, color: str, **columns) -> dict:
    """Build a catalog row for the given product and color."""
    return {
        "uid": make_full_id(product) + make_full_id(color),
        "cloud_prod_id": make_full_id(product),
        "product_id": make_full_id(f"item-{product}"),
        "short_id": product[-12:],
        "color_num": 1,
        "title": f"Title {product}",
        "category": "running",
        "product_type": "FOOTWEAR",
        "currency": "USD",
        "channel": "['Web Shop']",
        "label": "AVAILABLE",
        "prod_url": f"https://shop.example/{product}",
        "color_id": make_full_id(color),
        "source_file": "data/products/shop_01JAN2024_0000.csv",
        "snapshot_at": datetime(2024, 1, 1),
        **columns,
    }


def make_sales_row(
    ticket_number: int, color: str, amount, product: str = "any", **columns
) -> dict:
    """Build a sales row for the given color."""
    return {
        "ticket_id": ticket_number,
        "uid": make_full_id(product) + make_full_id(color),
        "currency": "USD",
        "amount": amount,
        "quantity": 1,
        "sale_date": "2024-01-05",
        "source_file": "data/sales/2024/01/05/shop_sales_2024_01_05.csv",
        "landed_at": datetime(2024, 1, 6),
        **columns,
    }


def make_feed_body(items: list | None) -> str:
    return json.dumps({"data": {"products": {"products": items}}})


def make_csv_body(layout: CsvLayout, rows: Iterable[dict], line_end: str = "\n") -> str:
    """Serialize rows to CSV text with a header row and an index column."""
    records = [[field.header for field in layout.fields]]
    records += [
        [{"row_num": index, **row}.get(name) for name in layout.columns]
        for index, row in enumerate(rows)
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named input table in Arrow. Missing columns are null, and ``row_num`` defaults to the row index."""
    columns = INPUT_TABLES[name]
    indexed_rows = [{"row_num": index, **row} for index, row in enumerate(rows)]
    for row in indexed_rows:
        for column, value in row.items():
            if columns.get(column) == MONEY_TYPE and value is not None:
                row[column] = Decimal(str(value))
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(indexed_rows, schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_TABLES[name])
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_files(folder: Path, bodies: dict[str, str]) -> str:
    """Write each body to its relative path under ``folder``, without newline translation."""
    folder.mkdir(exist_ok=True)
    for path, body in bodies.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(body.encode())
    return str(folder)

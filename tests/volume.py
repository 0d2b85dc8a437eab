"""Synthetic sales data for shuffle size tests, and helpers for inspecting shuffle inputs."""

import random
from datetime import datetime
from itertools import batched
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.rows import make_catalog_row, make_sales_row

_UUID = "0123abcd-00ef-4a5b-8c9d-00000000ffff"
EDGE_CASE_IDS = [
    "",
    "short",
    _UUID,
    _UUID * 2,
    _UUID.upper() * 2,
    _UUID * 2 + "\n",
    _UUID + "軽" * 36,
    _UUID.replace("-", ""),
]


def generate_high_volume_sales(
    num_rows: int = 8_000, num_colorways: int = 2_000
) -> list[dict]:
    """Generate one day of sales with UUID-based uids and a few edge cases. The last ticket ID is duplicated."""
    rng = random.Random(1)
    uids = [
        "".join(str(UUID(int=rng.getrandbits(128))) for _ in range(2))
        for _ in range(num_colorways)
    ]
    sold_uids = [*EDGE_CASE_IDS, *rng.choices(uids, k=num_rows - len(EDGE_CASE_IDS))]
    return [
        make_sales_row(min(i, num_rows - 2), "", 10, uid=uid)
        for i, uid in enumerate(sold_uids)
    ]


def generate_high_volume_tables() -> dict[str, list[dict]]:
    """Generate a catalog and one day of sales in each of two months, with a few late, resent and invalid rows."""

    def make_file_metadata(month: int) -> dict:
        source_file = f"data/sales/2023/{month}/05/shop_sales_2023_{month}_05.csv"
        return {"source_file": source_file, "landed_at": datetime(2023, month, 6)}

    october_sales, november_sales = (
        [
            sale | make_file_metadata(month) | {"sale_date": f"2023-{month}-05"}
            for sale in generate_high_volume_sales(400, 40)
        ]
        for month in (10, 11)
    )
    october_sales[20]["amount"] = None
    resent_sales = [
        sale | make_file_metadata(11) | {"amount": 11} for sale in october_sales[18:22]
    ]
    late_sales = [
        sale | make_file_metadata(11) | {"ticket_id": 1_000 + sale["ticket_id"]}
        for sale in october_sales[:3]
    ]
    malformed_date_sale = november_sales[30] | {"sale_date": "05/11/2023"}
    uids = sorted({sale["uid"] for sale in october_sales} - {""})[::2]
    catalog = [
        make_catalog_row(str(i % 5), "", uid=uid, color_description=str(i))
        for i, uid in enumerate(uids * 3)
    ]
    return {
        "catalog_rows": catalog,
        "ticket_rows": [
            *resent_sales,
            *october_sales,
            *november_sales,
            *late_sales,
            malformed_date_sale,
        ],
    }


def capture_shuffle_inputs(
    monkeypatch, module: object, function_name: str
) -> list[DataFrame]:
    """Patch a module's shuffle function and return a list that records the input DataFrame of each call."""

    def shuffle_spy(df: DataFrame, *args, **kwargs):
        captured_inputs.append(df)
        return original_shuffle(df, *args, **kwargs)

    captured_inputs = []
    original_shuffle = getattr(module, function_name)
    monkeypatch.setattr(module, function_name, shuffle_spy)
    return captured_inputs


def compressed_size(df: DataFrame, column: str) -> int:
    """Estimate a column's shuffle size in bytes by LZ4-compressing its values in row order, in blocks of 200."""
    row_fields = zip(
        *(
            field.cast(pa.binary()).to_pylist()
            for field in df.select(column).toArrow().flatten().columns
        )
    )
    values = (b"".join(filter(None, fields)) for fields in row_fields)
    return sum(
        len(pa.compress(b"".join(block), "lz4")) for block in batched(values, 200)
    )

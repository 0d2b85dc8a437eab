"""Tests for reading landed files from directories and writing CSV output idempotently."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, collect_tuples
from tests.rows import (
    make_csv_body,
    make_dataframe,
    make_catalog_row,
    read_rows,
    make_sales_row,
    write_files,
    write_tables,
)
from tillhouse.catalog.export import read_snapshots, write_snapshots
from tillhouse.sales.export import read_daily_sales, write_daily_sales
from tillhouse.sources.csv_format import CATALOG_CSV, NA_VALUES, SALES_CSV
from tillhouse.sources.csv_reader import parse_csv_bodies
from tillhouse.sources.inputs import read_input
from tillhouse.sources.landing import open_landing, read_landed_csv
from tillhouse.sources.positions import convert_positions, read_positions
from tillhouse.sources.raw_lake import export_raw_lake, summarize_lake
from tillhouse.sources.tables import table_path
from tillhouse.warehouse.dimensions import CatalogBatch
from tillhouse.warehouse.processed import (
    CHANNELS,
    count_processed_rows,
    publish_processed,
    read_processed,
    processed_zone_path,
)


def unpack(data_dir: str, table: str, output_dir: Path) -> str:
    return write_files(
        output_dir,
        {row["file_path"]: row["body"] for row in read_rows(data_dir, table)},
    )


def read_csv_records(directory: Path) -> list[list[str]]:
    """Return the header followed by the records of all CSV files under a directory, in path order."""
    records_per_file = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records_per_file.append(list(csv.reader(file)))
    return [
        records_per_file[0][0],
        *(record for records in records_per_file for record in records[1:]),
    ]


def strip_trailing_carriage_returns(records: list[tuple]) -> list[tuple]:
    """Strip each record's trailing CR, which the directory reader treats as a line ending (its only known limitation)."""
    return [
        (*record[:-1], record[-1] and (record[-1].removesuffix("\r") or None))
        for record in records
    ]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices('"",\n\r \\#\0\ta\'é', k=rng.randrange(1, 6)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("layout", [CATALOG_CSV, SALES_CSV], ids=["catalog", "sales"])
@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_directory_reader_returns_valid_records_and_quarantines_malformed_ones(
    spark, request, tmp_path, tables, layout
):
    data_dir = request.getfixturevalue(tables)
    landing_dir = unpack(data_dir, "landed_files", tmp_path / "landing zone")
    valid_records, malformed_record_paths = brute_force.parse_csv_records(
        read_rows(data_dir, "landed_files"), layout
    )
    for _ in range(2):
        assert_same_rows(
            collect_tuples(read_landed_csv(spark, landing_dir, layout, str(tmp_path))),
            strip_trailing_carriage_returns(valid_records),
        )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/landed_{layout.kind}")
    quarantined_paths_df = quarantine_df.filter(
        "reason IS NOT NULL AND record IS NOT NULL"
    ).select("source_file")
    assert_same_rows(
        collect_tuples(quarantined_paths_df),
        [(path,) for path in malformed_record_paths],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_readers_preserve_special_characters(spark, tmp_path, line_end):
    texts = generate_edge_case_texts(1500)
    body = make_csv_body(
        CATALOG_CSV,
        [
            make_catalog_row("p", "c", title=text, color_image_url=text)
            for text in texts
        ],
        line_end,
    )
    data_dir = write_tables(
        tmp_path, landed_files=[{"file_path": "data/products/a.csv", "body": body}]
    )
    expected = [(row_num, text, text) for row_num, text in enumerate(texts)]

    def read_records(landing_path: str) -> list[tuple]:
        return collect_tuples(
            open_landing(spark, landing_path)
            .records(CATALOG_CSV)
            .select("row_num", "title", "color_image_url")
        )

    assert_same_rows(read_records(table_path(data_dir, "landed_files")), expected)
    assert_same_rows(
        read_records(unpack(data_dir, "landed_files", tmp_path / "files")),
        strip_trailing_carriage_returns(expected),
    )


def test_large_file_is_parsed_across_multiple_partitions(spark, like_a_cluster):
    body = make_csv_body(
        SALES_CSV, [make_sales_row(ticket_id, "c", 1) for ticket_id in range(400)]
    )
    parsed_df = parse_csv_bodies(
        make_dataframe(spark, "landed_files", [{"file_path": "a", "body": body}]),
        SALES_CSV,
        1000,
    )
    ticket_ids, partition_ids = zip(
        *collect_tuples(parsed_df.selectExpr("ticket_id", "spark_partition_id()"))
    )
    assert sorted(ticket_ids) == list(range(400)) and len(set(partition_ids)) == 8


def test_directory_listing_matches_archive_including_empty_files(
    spark, odd_dir, tmp_path
):
    landing = open_landing(spark, unpack(odd_dir, "landed_files", tmp_path))
    expected = [
        (row["file_path"], len(row["body"].encode()))
        for row in read_rows(odd_dir, "landed_files")
    ]
    assert_same_rows(collect_tuples(landing.files()), expected)


def test_open_landing_accepts_empty_directory_and_raises_if_missing(spark, tmp_path):
    landing = open_landing(spark, str(tmp_path))
    assert landing.files().isEmpty() and landing.records(SALES_CSV).isEmpty()
    with pytest.raises(FileNotFoundError, match="landed files"):
        open_landing(spark, f"{tmp_path}/nowhere")


def test_converting_positions_from_directory_overwrites_previous_output(
    spark, odd_dir, tmp_path
):
    convert_positions(spark, table_path(odd_dir, "position_files"), str(tmp_path))
    archive_rows = collect_tuples(read_positions(spark, str(tmp_path)))
    convert_positions(
        spark, unpack(odd_dir, "position_files", tmp_path / "in"), str(tmp_path)
    )
    assert_same_rows(collect_tuples(read_positions(spark, str(tmp_path))), archive_rows)
    assert read_csv_records(tmp_path / "positions")[0] == [
        "year",
        "month",
        "day",
        "user_id",
        "x_coordinate",
        "y_coordinate",
    ]
    reason_counts = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/quarantine/positions")
            .groupBy("reason")
            .count()
        )
    )
    assert reason_counts == {
        "not a JSON array of records": 5,
        "bad date": 121 - len(archive_rows),
    }


def test_snapshots_preserve_special_characters_and_row_order(
    spark, tmp_path, like_a_cluster
):
    texts = generate_edge_case_texts(1500) + list(NA_VALUES)
    catalog_rows = [
        make_catalog_row(
            "p", f"c{-n}", title=text, color_image_url=text, sale=n % 2 == 0
        )
        for n, text in enumerate(texts)
    ]
    write_snapshots(make_dataframe(spark, "catalog_rows", catalog_rows), str(tmp_path))

    expected = [(None, None) if text in NA_VALUES else (text, text) for text in texts]
    snapshot_df = read_snapshots(spark, str(tmp_path)).orderBy("row_num")
    assert collect_tuples(snapshot_df.select("title", "color_image_url")) == expected
    (partition_dir,) = tmp_path.glob(
        "snapshots/snapshot=01JAN2024_0000/category_name=running-*"
    )
    header, *records = read_csv_records(partition_dir)
    assert header[:3] == ["", "UID", "cloudProdID"] and len(header) == 45
    assert [record[6] for record in records] == texts
    assert [record[13] for record in records[:2]] == ["True", "False"]
    reloaded_df = read_input(spark, f"{tmp_path}/snapshots", CATALOG_CSV).rows
    assert collect_tuples(reloaded_df.groupBy("snapshot_at").count()) == [
        (datetime(2024, 1, 1), len(texts))
    ]


def test_rewriting_snapshot_fully_overwrites_only_that_snapshot(spark, tmp_path):
    february_overrides = {"snapshot_at": datetime(2024, 2, 1)}
    initial_rows = [
        make_catalog_row("p", "old"),
        make_catalog_row("p", "gone", category="a/b +%"),
        make_catalog_row("p", "other", category="a/b +%", **february_overrides),
    ]
    write_snapshots(make_dataframe(spark, "catalog_rows", initial_rows), str(tmp_path))
    write_snapshots(
        make_dataframe(spark, "catalog_rows", [make_catalog_row("p", "new")]),
        str(tmp_path),
    )
    snapshots_df = read_snapshots(spark, str(tmp_path)).selectExpr(
        "snapshot", "ltrim('-', color_id)"
    )
    assert_same_rows(
        collect_tuples(snapshots_df),
        [("01JAN2024_0000", "new"), ("01FEB2024_0000", "other")],
    )


def test_daily_sales_rerun_overwrites_only_affected_partition(
    spark, tmp_path, like_a_cluster
):
    high_volume_sales = [make_sales_row(500 - i, "c", 1) for i in range(400)]
    other_sales = [
        make_sales_row(1, "c", "2.5", sale_date="2024-02-01"),
        make_sales_row(2, "c", 3, sale_date="2024-2-1"),
    ]
    write_daily_sales(
        make_dataframe(spark, "ticket_rows", other_sales + high_volume_sales),
        str(tmp_path),
    )
    partition_dir = tmp_path / "sales/year=2024/month=01/day=05"
    header, *records = read_csv_records(partition_dir)
    assert header == ["", "ticket_id", "UID", "currency", "sales", "quantity", "date"]
    assert [int(record[1]) for record in records] == [
        row["ticket_id"] for row in high_volume_sales
    ]
    assert len(list(partition_dir.glob("*.csv"))) > 4

    write_daily_sales(
        make_dataframe(
            spark, "ticket_rows", [make_sales_row(7, "c", 9), other_sales[1]]
        ),
        str(tmp_path),
    )
    exported_df = read_daily_sales(spark, str(tmp_path)).select(
        "month", "ticket_id", "amount"
    )
    assert_same_rows(collect_tuples(exported_df), [("01", 7, 9), ("02", 1, 2.5)])
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine/sales").select("sale_date")
    ) == [("2024-2-1",)]


def test_republishing_file_overwrites_only_its_output(spark, tmp_path):
    lake_dir = str(tmp_path)
    empty_sales_df = make_dataframe(spark, "ticket_rows", [])
    catalog_rows = [
        make_catalog_row("p", "c", source_file="a.csv"),
        make_catalog_row(
            "q", "d", source_file="b.csv", channel="""["Members' Club"]"""
        ),
    ]
    sales_df = make_dataframe(
        spark, "ticket_rows", [make_sales_row(1, "c", 5, source_file="s")]
    )
    publish_processed(
        make_dataframe(spark, "catalog_rows", catalog_rows), sales_df, lake_dir
    )
    updated_rows = [
        make_catalog_row("p", color, source_file="a.csv", channel="[]")
        for color in "cd"
    ]
    publish_processed(
        make_dataframe(spark, "catalog_rows", updated_rows), empty_sales_df, lake_dir
    )

    counts = {
        (file, stage): count
        for file, stage, count in collect_tuples(count_processed_rows(spark, lake_dir))
    }
    stages = ("additional_properties", "channel", "product_channel")
    assert [counts["a.csv", stage] for stage in stages] == [2, 0, 0]
    assert [counts["b.csv", stage] for stage in stages] == [1, 1, 1]
    assert counts["s", "additional_properties"] == 1
    channels_df = read_processed(spark, processed_zone_path(lake_dir), CHANNELS)
    assert collect_tuples(channels_df.select("name", "source_file")) == [
        ("Members' Club", "b.csv")
    ]


def test_published_paths_mirror_sources_and_round_trip_file_names(spark, tmp_path):
    source_files = [
        "data/products/2024/a.csv",
        "products/2024/a.csv",
        "data/_x/軽 *=.csv",
        "data/" + "long" * 100,
        "data/",
    ]
    catalog_rows = [
        make_catalog_row("p", "c", source_file=name) for name in source_files
    ]
    publish_processed(
        make_dataframe(spark, "catalog_rows", catalog_rows),
        make_dataframe(spark, "ticket_rows", []),
        str(tmp_path),
    )
    assert (
        len(
            read_csv_records(
                tmp_path / "processed/products/2024/additional_properties/a.csv"
            )
        )
        == 2
    )
    channels_df = read_processed(spark, processed_zone_path(str(tmp_path)), CHANNELS)
    assert_same_rows(
        collect_tuples(channels_df.select("source_file")),
        [(name,) for name in source_files],
    )


def test_snapshot_export_is_idempotent_and_round_trips(spark, tmp_path):
    catalog_df = make_dataframe(
        spark,
        "catalog_rows",
        [
            make_catalog_row("first", "c"),
            make_catalog_row("second", "c", category="golf"),
        ],
    )
    for _ in range(2):
        write_snapshots(catalog_df, str(tmp_path))
        exported_df = read_input(spark, f"{tmp_path}/snapshots", CATALOG_CSV).rows
        assert set(collect_tuples(exported_df.select("source_file"))) == {
            ("snapshot=01JAN2024_0000",)
        }
    original_dim_df, reloaded_dim_df = (
        CatalogBatch(df).color_dim().drop("source_file")
        for df in (catalog_df, exported_df)
    )
    assert collect_tuples(reloaded_dim_df) == collect_tuples(original_dim_df)


def test_sales_line_with_unclosed_quote_is_quarantined(spark, tmp_path):
    sales = [
        make_sales_row(1, "c", 1, sale_date="2024-01-05\nmore"),
        make_sales_row(2, 'a "b", c', 1, sale_date='5" wide'),
    ]
    landing_dir = write_files(
        tmp_path / "in", {"data/sales/a.csv": make_csv_body(SALES_CSV, sales, "\r\n")}
    )
    valid_df = read_landed_csv(spark, landing_dir, SALES_CSV, str(tmp_path))
    assert collect_tuples(valid_df.select("ticket_id", "sale_date")) == [(2, '5" wide')]
    assert spark.read.parquet(f"{tmp_path}/quarantine/landed_sales").count() == 2


def test_raw_lake_reexport_overwrites_only_files_exported_for_that_day(
    spark, tmp_path, like_a_cluster
):
    def export_sales(*sales: dict) -> None:
        export_raw_lake(
            make_dataframe(spark, "catalog_rows", [make_catalog_row("p", "c")]),
            make_dataframe(spark, "ticket_rows", sales),
            lake_dir,
        )

    landed_csv = make_csv_body(SALES_CSV, [make_sales_row(9, "c", 100)])
    lake_dir = write_files(
        tmp_path, {"data/sales/2024/01/05/shop_2024_01_05.csv": landed_csv}
    )
    export_sales(
        *(make_sales_row(500 - i, "c", 1) for i in range(400)),
        make_sales_row(1, "c", 2, sale_date="2024-02-01"),
    )
    _, *records = read_csv_records(tmp_path / "data/sales/2024/01/05")
    assert [int(record[1]) for record in records] == [*range(500, 100, -1), 9]
    february_csv = (
        tmp_path / "data/sales/2024/02/01/part-000000_2024_02_01.csv"
    ).read_text()
    assert february_csv.splitlines()[0] == landed_csv.splitlines()[0]

    export_sales(make_sales_row(7, "c", 5))
    assert_same_rows(
        collect_tuples(
            summarize_lake(spark, lake_dir).select(
                "named_at", "row_count", "total_sales"
            )
        ),
        [
            (datetime(2024, 1, 1), 1, None),
            (datetime(2024, 1, 5), 2, 105),
            (datetime(2024, 2, 1), 1, 2),
        ],
    )

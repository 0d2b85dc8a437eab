"""Test that large batches are published compressed and read back unchanged."""

import csv
import gzip

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import make_dataframe, make_catalog_row, make_sales_row
from tests.volume import (
    generate_high_volume_sales,
    compressed_size,
    capture_shuffle_inputs,
)
from tillhouse.operators import packed_ids
from tillhouse.warehouse import processed


def test_large_batch_is_gzipped_and_republishing_overwrites_either_format(
    spark, tmp_path, monkeypatch
):
    def publish_and_verify(*texts: str | None) -> None:
        catalog_df = make_dataframe(
            spark,
            "catalog_rows",
            [make_catalog_row("p", "c", title=text, channel="[]") for text in texts],
        )
        sales_df = make_dataframe(
            spark,
            "ticket_rows",
            [make_sales_row(1, "c", 5, currency=text) for text in texts],
        )
        processed.publish_processed(catalog_df, sales_df, str(tmp_path))
        for output, expected_df in (
            (processed.CATALOG, catalog_df),
            (processed.SALES, sales_df),
        ):
            actual_df = processed.read_processed(
                spark, processed.processed_zone_path(str(tmp_path)), output
            )
            assert_same_rows(
                collect_tuples(actual_df.select(*expected_df.columns)),
                collect_tuples(expected_df),
            )

    monkeypatch.setattr(processed, "MOST_PLAIN_LINES", 2)
    publish_and_verify("plain")
    publish_and_verify(None, "", 'two\nlines, "軽"')
    part_contents = {
        path.name: gzip.decompress(path.read_bytes())
        for path in tmp_path.rglob("part-*.csv.gz")
    }
    assert (
        len(part_contents) == 4
        and part_contents["part-000000.channel.csv.gz"] == b"id,name\n"
    )
    assert part_contents["part-000000.sales.csv.gz"].startswith(b"ticket_id,uid,")
    publish_and_verify("plain again")


def test_large_batch_shuffles_packed_uids_and_publishes_identical_csv(
    spark, tmp_path, monkeypatch
):
    def publish(lake_name: str) -> list[bytes]:
        processed.publish_processed(
            make_dataframe(spark, "catalog_rows", []),
            sales_df,
            str(tmp_path / lake_name),
        )
        return [
            path.read_bytes()
            for path in sorted((tmp_path / lake_name).rglob("part-*.sales.csv"))
        ]

    sales_df = make_dataframe(
        spark,
        "ticket_rows",
        [
            sale | {"row_num": row_num}
            for row_num, sale in enumerate(generate_high_volume_sales())
        ][::-1],
    )
    (expected_csv,) = publish("plain")
    row_nums = [
        int(record["row_num"])
        for record in csv.DictReader(expected_csv.decode().splitlines(True))
    ]
    assert row_nums == list(range(sales_df.count()))
    monkeypatch.setattr(packed_ids, "MOST_PLAIN_ROWS", 100)
    shuffle_inputs = capture_shuffle_inputs(monkeypatch, processed, "_lines_by_file")
    assert publish("packed") == [expected_csv]
    (packed_df,) = (df for df in shuffle_inputs if "ticket_id" in df.columns)
    assert compressed_size(packed_df, "uid") < 0.55 * compressed_size(sales_df, "uid")

"""End-to-end CLI tests, from loading a crawl to generating reports."""

from pathlib import Path

import pytest

from tests.compare import collect_tuples
from tests.rows import make_csv_body, make_catalog_row, make_sales_row, write_files
from tillhouse.cli import main
from tillhouse.plans.registry import get_named_queries
from tillhouse.sales.export import read_daily_sales
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.views import get_catalog_listing


def test_pipeline_runs_from_crawl_to_reports(spark, shop_dir, tmp_path, capsys):
    warehouse_path = f"{tmp_path}/warehouse"
    main(["load-crawl", shop_dir, str(tmp_path), warehouse_path, "--max-pages", "1"])
    catalog_rows = (
        get_catalog_listing(Warehouse(spark, warehouse_path))
        .filter("title != ''")
        .orderBy("color")
        .take(9)
    )
    sales = [
        make_sales_row(ticket_id, "any", 10, uid=row.color)
        for ticket_id, row in enumerate(catalog_rows)
    ]
    daily_files = {
        "data/sales/a_2024_01_05.csv": make_csv_body(SALES_CSV, sales),
        "data/sales/a_2024_01_06.csv": "",
    }
    write_files(tmp_path, daily_files)
    main(["load-landed", str(tmp_path), warehouse_path, "--lake", str(tmp_path)])
    main(["load-dates", str(tmp_path), warehouse_path])
    corrections_dir = write_files(
        tmp_path / "resent",
        {"b.csv": make_csv_body(SALES_CSV, [sales[0] | {"amount": 15}])},
    )
    main(["correct", corrections_dir, warehouse_path])
    main(["compact", warehouse_path])
    main(["reports", warehouse_path, f"{tmp_path}/reports"])

    counts = Warehouse(spark, warehouse_path).row_counts()
    assert (counts["date_dim"], counts["sales_fact"]) == (2, 9)
    assert collect_tuples(
        Warehouse(spark, warehouse_path).read("sales_fact").selectExpr("sum(sales)")
    ) == [(95,)]
    assert all(
        title
        for _, title, _ in collect_tuples(
            spark.read.parquet(f"{tmp_path}/reports/top_products")
        )
    )

    main(["empty", warehouse_path])
    capsys.readouterr()
    main(["count", warehouse_path])
    assert capsys.readouterr().out.split()[1::2] == ["0"] * 10


def test_named_query_saves_result(spark, odd_dir, tmp_path):
    main(["query", "top_titles", odd_dir, "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_query_guide_matches_named_query_docstrings():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in get_named_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in guide
    ] == []


@pytest.fixture
def csv_input(tmp_path) -> tuple[str, str]:
    """Create catalog and sales directories that are valid except for one unparsable amount."""
    return (
        write_files(
            tmp_path / "catalog",
            {"a.csv": make_csv_body(CATALOG_CSV, [make_catalog_row("p", "c")])},
        ),
        write_files(
            tmp_path / "tills",
            {
                "a.csv": make_csv_body(
                    SALES_CSV,
                    [make_sales_row(1, "c", 10), make_sales_row(2, "c", "ten")],
                )
            },
        ),
    )


def run_failing_command(args: list[str], capsys) -> str:
    with pytest.raises(SystemExit) as exc_info:
        main(args)
    assert exc_info.value.code == 1
    return capsys.readouterr().err


def test_strict_validation_fails_on_malformed_record(
    spark, csv_input, tmp_path, capsys
):
    message = run_failing_command(
        ["validate", *csv_input, str(tmp_path), "--strict"], capsys
    )
    assert "row 1 of a.csv" in message and "amount is not of type" in message


def test_export_quarantines_malformed_records(spark, csv_input, tmp_path):
    main(["export-sales", csv_input[1], str(tmp_path)])
    assert collect_tuples(
        read_daily_sales(spark, str(tmp_path)).select("ticket_id")
    ) == [(1,)]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine/records").select("row_num")
    ) == [(1,)]


@pytest.mark.parametrize(
    "command",
    [["count"], ["query", "top_products"], ["stream-price-changes", "no-inbox"]],
)
def test_missing_path_exits_with_error_message(spark, tmp_path, capsys, command):
    assert "cannot reach the" in run_failing_command(
        [*command, f"{tmp_path}/nowhere"], capsys
    )

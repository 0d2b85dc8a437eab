"""Test the number of shuffles needed to renumber tickets."""

from tests.compare import collect_tuples
from tests.rows import make_dataframe, make_sales_row
from tillhouse import storage
from tillhouse.operators import ranking
from tillhouse.sales.audits import renumber_tickets


def test_renumbering_deduplicates_and_sorts_in_one_shuffle(
    spark, like_a_cluster, monkeypatch, capsys
):
    def explain_and_materialize(df, *args):
        df.explain()
        return storage.materialize(df, *args)

    monkeypatch.setattr(ranking, "materialize", explain_and_materialize)
    tickets = [
        make_sales_row(ticket_id, color, 10)
        for ticket_id, color in ((7, "d"), (3, "c"), (7, "c"), (3, "c"))
    ]
    renumbered_df = renumber_tickets(make_dataframe(spark, "ticket_rows", tickets))
    assert capsys.readouterr().out.count("- Exchange ") == 1
    actual_df = renumbered_df.selectExpr(
        "new_ticket_id % 10", "ticket_id", "right(uid, 1)", "collided"
    )
    assert sorted(collect_tuples(actual_df)) == [
        (1, 3, "c", False),
        (2, 7, "c", True),
        (3, 7, "d", True),
    ]

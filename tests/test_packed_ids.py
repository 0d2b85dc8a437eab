"""Test that packing IDs for a shuffle is lossless."""

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.volume import EDGE_CASE_IDS
from tillhouse.operators.packed_ids import MOST_PLAIN_ROWS, ROWS_PER_TASK, PackedIds


@pytest.mark.parametrize("uuids", [1, 2])
def test_pack_unpack_round_trip_preserves_ids(spark, uuids):
    df = spark.createDataFrame(
        list(enumerate([*EDGE_CASE_IDS, None])), "number int, id string"
    )
    packer = PackedIds("id", uuids, MOST_PLAIN_ROWS + 1)
    packed_df = packer.pack(df)
    assert collect_tuples(
        packed_df.selectExpr("length(id.bytes) AS size").dropna()
    ) == [(16 * uuids,)]
    assert_same_rows(
        collect_tuples(packer.unpack(packed_df.repartition(3))), collect_tuples(df)
    )


def test_small_input_skips_packing_and_task_count_scales_with_rows(spark):
    df = spark.range(1)
    packer = PackedIds("id", 1, MOST_PLAIN_ROWS)
    assert packer.unpack(packer.pack(df)) is df and packer.tasks(spark) is None
    assert PackedIds("id", 1, 4_000 * ROWS_PER_TASK).tasks(spark) == 4_000

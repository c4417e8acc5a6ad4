"""An epoch transfers each block as a single serialized value."""

from aislerank.functions.arrays import unpack_tables
from aislerank.models.blocks import BlockConfig, TrainingSet, build_blocks


def test_epoch_reads_all_block_arrays_from_one_binary_column(spark):
    pairs = spark.range(90).selectExpr(
        "id div 3 AS user_id", "id % 7 AS product_id", "'train' AS split", "1 AS weight"
    )
    blocks = build_blocks(
        TrainingSet.without_features(pairs), BlockConfig(block_pairs=45)
    )
    packed_df = blocks.placed(epoch=1)
    arrays_df = blocks.table.rows.orderBy("block").drop("block", "packed")
    assert packed_df.dtypes == [
        ("number", "int"),
        ("packed", "binary"),
        ("block", "int"),
    ]
    assert (
        unpack_tables(packed_df.toArrow().sort_by("number")["packed"]).to_pylist()
        == arrays_df.toArrow().to_pylist()
    )

"""A fitted model stores its tokens in a separate table and never recomputes the vocabulary."""

from dataclasses import replace

from aislerank.models.blocks import TrainingSet
from aislerank.models.training import fit
from aislerank.profiles import RankerParams


def test_fitted_model_does_not_read_vocabulary_source(spark, table, tmp_path):
    table("side string, token string", [("user", "age:60+")]).write.parquet(
        f"{tmp_path}/vocabulary"
    )
    vocabulary = spark.read.parquet(f"{tmp_path}/vocabulary")
    pairs = spark.range(9).selectExpr(
        "id div 3 AS user_id", "id % 7 AS product_id", "'train' AS split", "1 AS weight"
    )
    training_set = replace(TrainingSet.without_features(pairs), vocabulary=vocabulary)
    model = fit(training_set, RankerParams(no_components=4, epochs=1))
    assert set(vocabulary.inputFiles()).isdisjoint(model.parameters().inputFiles())
    assert set(model.tokens.inputFiles()).isdisjoint(model.users.inputFiles())
    assert [
        (row.side, row.token, len(row.factors)) for row in model.tokens.collect()
    ] == [("user", "age:60+", 4)]

"""Test metrics for a stored model can be computed without its train AUC."""

from aislerank.models.epochs import Scores
from aislerank.models.training import mean_scores


def test_mean_scores_without_train_auc(table):
    users = table(
        "user_id bigint, bias double, factors array<float>",
        [(1, 0.0, [1.0]), (2, 0.0, [-1.0])],
    )
    products = table(
        "product_id bigint, bias double, factors array<float>",
        [(n, 0.0, [float(n)]) for n in range(6)],
    )
    split_df = table(
        "user_id bigint, product_id bigint, split string",
        [(1, 5, "train"), (1, 3, "test"), (2, 0, "train")],
    )
    assert mean_scores(users, products, split_df, train_auc=False) == Scores(
        None, 0.75, 0.1, 1.0
    )

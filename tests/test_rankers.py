import math
from itertools import permutations

import numpy as np
import pytest

from tests.support import to_sorted_pandas
from threshfold.frames import create_local_df
from threshfold.jobs import rankers

CANDIDATE_SCHEMA = "user_id long, item_id long, retrieval_rank int, features array<double>, relevant int"


def ndcg(relevances, k):
    dcg, ideal_dcg = (
        sum(
            (2**relevance - 1) / math.log2(position + 2)
            for position, relevance in enumerate(ranking[:k])
        )
        for ranking in (list(relevances), sorted(relevances, reverse=True))
    )
    return dcg / ideal_dcg


@pytest.fixture
def candidates(spark, random):
    """Return candidates ranked by the first feature, with relevance driven mainly by the other two's interaction."""
    x = random.normal(size=(500, 8, 3))
    x[..., 0] = -np.sort(-x[..., 0], axis=1)
    relevant = (
        0.5 * x[..., 0]
        + 2 * (x[..., 1] * x[..., 2] > 0.3)
        + random.normal(size=(500, 8)) / 2
        > 1.7
    )
    rows = [
        (*user_item, user_item[1] + 1, x[user_item].tolist(), int(is_relevant))
        for user_item, is_relevant in np.ndenumerate(relevant)
    ]
    return create_local_df(spark, rows, CANDIDATE_SCHEMA)


def test_ranker_outperforms_retrieval_on_held_out_users(candidates, tmp_path):
    run = rankers.train_ranker(candidates, str(tmp_path))
    ranked = to_sorted_pandas(run.table("candidates"), "user_id", "item_id")
    assert ranked.groupby("split").user_id.nunique().to_dict() == {
        "test": 100,
        "train": 400,
    }
    user_groups = [
        rows
        for _, rows in ranked[ranked.split == "test"].groupby("user_id")
        if rows.relevant.any()
    ]
    ndcg_by_stage = {
        row["stage"]: row["ndcg"] for row in run.report()["test"] if row["k"] == 5
    }
    for stage, rank_col in (
        ("retrieved", "retrieval_rank"),
        ("reranked", "final_rank"),
    ):
        assert ndcg_by_stage[stage] == pytest.approx(
            np.mean(
                [ndcg(rows.sort_values(rank_col).relevant, 5) for rows in user_groups]
            )
        )
    assert ndcg_by_stage["reranked"] > ndcg_by_stage["retrieved"] + 0.2

    inference_run = rankers.rerank_candidates(
        candidates.drop("relevant"), run.path("ranker"), str(tmp_path / "served")
    )
    test_users = ", ".join(map(str, set(ranked[ranked.split == "test"].user_id)))
    flipped_labels_df = candidates.selectExpr(
        "* EXCEPT (relevant)", f"relevant ^ int(user_id IN ({test_users})) AS relevant"
    )
    for other_run in (
        inference_run,
        rankers.train_ranker(flipped_labels_df, str(tmp_path)),
    ):
        other_ranked = to_sorted_pandas(
            other_run.table("candidates"), "user_id", "item_id"
        )
        assert other_ranked.ranker_score.equals(
            ranked.ranker_score
        ) and other_ranked.final_rank.equals(ranked.final_rank)


def test_train_ranker_handles_empty_input_and_rejects_invalid_candidates(
    candidates, monkeypatch, tmp_path
):
    assert (
        rankers.train_ranker(candidates.where("user_id < 0"), str(tmp_path))
        .table("candidates")
        .count()
        == 0
    )
    ragged_df = candidates.selectExpr(
        "* EXCEPT (features)", "slice(features, 1, 2 + int(item_id > 0)) AS features"
    )
    with pytest.raises(ValueError, match="equally many"):
        rankers.train_ranker(ragged_df, str(tmp_path))
    monkeypatch.setattr(rankers, "MAX_LIST_ROWS", 7)
    with pytest.raises(ValueError, match="8 candidates"):
        rankers.train_ranker(candidates, str(tmp_path))

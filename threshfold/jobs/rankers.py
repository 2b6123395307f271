"""Train a ranker that optimises NDCG over each user's candidates, and use it to rerank new candidates.

Candidates have a ``user_id``, an ``item_id``, a 1-based ``retrieval_rank``, and an array of finite ``features``.
Training also requires a ``relevant`` label: a boolean or a non-negative relevance grade.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshfold.frames import collect_records, require_columns
from threshfold.functions.arrays import all_finite
from threshfold.functions.randomness import DEFAULT_SEED
from threshfold.models.base import load_model, save_and_reload
from threshfold.models.boosting import fit_boosted_trees
from threshfold.models.trees import TreeSettings
from threshfold.operators import ranking
from threshfold.operators.ranking import ITEM, USER
from threshfold.operators.splits import random_split
from threshfold.scratch import checkpoint
from threshfold.sources.runs import Run, new_run

# Each list is ranked in a single task. Retrieval returns tens or hundreds of candidates, so more indicates bad input.
MAX_LIST_ROWS = 10_000
MAX_GRADE = 30


def train_ranker(
    candidates: DataFrame,
    output: str,
    rounds: int = 100,
    rate: float = 0.1,
    leaves: int = 31,
    min_leaf_rows: int = 20,
    l2: float = 1.0,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Fit LambdaRank trees on the training users' candidates, and evaluate them on held-out users.

    Writes the ``ranker``, all ``candidates`` with their ``split``, ``ranker_score`` and ``final_rank``, and
    ``report.json`` with ranking metrics, before and after reranking, for test users who have a relevant candidate.
    """
    require_columns(candidates, [USER, ITEM, "retrieval_rank", "features", "relevant"])
    tree_settings = TreeSettings(
        "lambdarank",
        1,
        rounds,
        rate,
        leaves - 1,
        min_leaf_rows,
        l2=l2,
        max_leaves=leaves,
    )
    df = checkpoint(
        candidates.select(USER, ITEM, "retrieval_rank", "features", "relevant")
    )
    n_features = _validate_and_count_features(
        df, F.col("relevant").cast("double").between(0, MAX_GRADE)
    )
    df = df.join(
        random_split(
            checkpoint(df.select(USER).distinct()), [USER], test_share, seed=seed
        ),
        USER,
    )
    train_df = df.filter("split = 'train'").withColumnRenamed("features", "coded")
    model = fit_boosted_trees(
        train_df, [USER], "relevant", [0] * n_features, [tree_settings], seed
    )
    with new_run(df.sparkSession, output) as run:
        ranker = save_and_reload(run.spark, PipelineModel([model]), run.path("ranker"))
        ranked_df = run.write_table("candidates", _rerank_candidates(df, ranker))
        settings = {
            "rounds": rounds,
            "rate": rate,
            "leaves": leaves,
            "min_leaf_rows": min_leaf_rows,
            "l2": l2,
        }
        settings |= {"test_share": test_share, "seed": seed}
        run.write_report(
            {
                "settings": settings,
                "test": collect_records(
                    _compute_ranking_metrics(ranked_df.filter("split = 'test'"))
                ),
            }
        )
    return run


def rerank_candidates(candidates: DataFrame, model_path: str, output: str) -> Run:
    """Rerank unlabelled candidates with a saved ranker. Writes ``candidates`` with ``ranker_score`` and ``final_rank``."""
    require_columns(candidates, [USER, ITEM, "features"])
    ranker = load_model(candidates.sparkSession, model_path)
    n_features = _validate_and_count_features(candidates, F.lit(True))
    if n_features not in (0, ranker.stages[0].n_inputs):
        raise ValueError(
            f"The ranker takes {ranker.stages[0].n_inputs} features, not {n_features}"
        )
    with new_run(candidates.sparkSession, output) as run:
        run.write_table("candidates", _rerank_candidates(candidates, ranker))
    return run


def _validate_and_count_features(candidates: DataFrame, has_valid_label: Column) -> int:
    """Return the number of features, or 0 for empty input. Raises if a row is invalid or a candidate list is too long."""
    is_valid = F.coalesce(
        F.col(USER).isNotNull() & all_finite("features") & has_valid_label, F.lit(False)
    )
    counts_df = candidates.groupBy(
        USER, F.size("features").alias("width"), is_valid.alias("is_fit")
    ).count()
    agg_exprs = (
        "nvl(min(is_fit) AND min(width) = max(width), true)",
        "nvl(max(width), 0)",
        "nvl(max(count), 0)",
    )
    all_valid, n_features, max_list_size = counts_df.selectExpr(*agg_exprs).first()
    if not all_valid:
        raise ValueError(
            f"Candidates need a user, equally many finite features, and grades from 0 to {MAX_GRADE}"
        )
    if max_list_size > MAX_LIST_ROWS:
        raise ValueError(
            f"A user has {max_list_size} candidates, and at most {MAX_LIST_ROWS} can be ranked"
        )
    return n_features


def _rerank_candidates(candidates: DataFrame, ranker: PipelineModel) -> DataFrame:
    scored_df = ranker.transform(candidates.withColumnRenamed("features", "coded"))
    scored_df = scored_df.withColumn("ranker_score", F.get("margins", 0)).drop(
        "coded", "margins"
    )
    return ranking.rerank(scored_df, [F.desc("ranker_score")], "final_rank")


def _compute_ranking_metrics(ranked_df: DataFrame) -> DataFrame:
    """Compute metrics with binary relevance (any grade above 0). The ideal ranking has all relevant candidates first."""
    relevance_df = ranked_df.withColumn("relevant", F.col("relevant").cast("boolean"))
    relevance_df = relevance_df.withColumn(
        "n_relevant", F.count_if("relevant").over(Window.partitionBy(USER))
    )
    rank_columns = {"retrieved": "retrieval_rank", "reranked": "final_rank"}
    return ranking.list_metrics(relevance_df.filter("n_relevant > 0"), rank_columns)

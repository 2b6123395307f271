"""All insults and group names in this module are fictional test data."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import (
    to_sorted_pandas,
    get_physical_plan,
    roc_auc,
    collect_rows,
    get_tables_dir,
)
from threshfold.frames import create_local_df
from threshfold.llm.factorization import (
    FactorizationMachine,
    FactorizationMachineSettings,
    SparseRows,
)
from threshfold.llm.queries import toxicity_scores
from threshfold.llm.terms import compute_log_term_frequencies
from threshfold.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from threshfold.sources.tables import read_table

LABEL_SCHEMA = "doc_id long, toxic int"
# Each word is equally frequent in toxic and clean texts, so only pairwise interactions predict the label.
WORD_PAIR_LABELS = {
    "zorbians vermin": 1,
    "weevils vermin": 0,
    "zorbians welcome": 0,
    "weevils welcome": 1,
}


def to_sparse_rows(matrix):
    row_indices, col_indices = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(row_indices, range(len(matrix) + 1)),
        col_indices,
        matrix[row_indices, col_indices],
    )


def to_feature_dicts(*texts):
    features = compute_log_term_frequencies(pa.array(texts))
    return [dict(zip(*features.take(np.array([i]))[1:])) for i in range(len(texts))]


def make_word_pair_corpus(spark, n_docs):
    pairs = random.Random(5).choices(list(WORD_PAIR_LABELS), k=n_docs)
    texts = [pair.replace(" ", f" {prose(i, 25)} ") for i, pair in enumerate(pairs)]
    return make_documents(spark, texts), create_local_df(
        spark,
        [(i, WORD_PAIR_LABELS[pair]) for i, pair in enumerate(pairs)],
        LABEL_SCHEMA,
    )


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient(random):
    x = random.random((9, 5)) * (random.random((9, 5)) < 0.6)
    labels = random.integers(0, 2, 9)
    parameters = random.normal(size=(4, 6))

    def predict_proba(p):
        interactions = sum(
            p[1:, i] @ p[1:, j] * x[:, i] * x[:, j]
            for i, j in combinations(range(5), 2)
        )
        return 1 / (1 + np.exp(-(p[0, -1] + x @ p[0, :-1] + interactions)))

    def log_loss(p):
        return -np.log(np.where(labels, predict_proba(p), 1 - predict_proba(p))).mean()

    perturbations = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (log_loss(parameters + delta) - log_loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        FactorizationMachine(parameters).probabilities(to_sparse_rows(x)),
        predict_proba(parameters),
    )
    np.testing.assert_allclose(
        FactorizationMachine(parameters).gradient(to_sparse_rows(x), labels).ravel(),
        numerical_gradient,
        atol=1e-7,
    )


def test_terms_are_case_folded_words_and_prefixes():
    lowercase, uppercase, suffixed, empty, skewed = to_feature_dicts(
        "école ab", "«ÉCOLE»,ab!", "écoles", " ?! ", "ab " + "c " * 399
    )
    assert (
        lowercase == uppercase
        and len(lowercase) == 5
        and len(lowercase.keys() & suffixed.keys()) == 3
        and empty == {}
    )
    assert list(lowercase.values()) == pytest.approx([math.log(2)] * 5)
    assert sorted(skewed.values()) == pytest.approx([math.log(1.25), math.log(100.75)])


def test_learns_pairwise_interactions_that_a_linear_model_misses(spark):
    docs, labels = make_word_pair_corpus(spark, 2400)

    def held_out_accuracy(**settings):
        model = fit_toxicity(
            docs,
            labels.where("doc_id < 2000"),
            settings=FactorizationMachineSettings(**settings),
        )
        scored_df = score_toxicity(docs.where("doc_id >= 2000"), model).join(
            labels, "doc_id"
        )
        return scored_df.where("predicted = toxic").count() / 400

    assert held_out_accuracy() > 0.97 and held_out_accuracy(shard_rows=400) > 0.97
    assert held_out_accuracy(n_factors=0) < 0.65


def test_model_is_independent_of_partitioning_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    docs, labels = make_word_pair_corpus(spark, 300)
    settings = FactorizationMachineSettings(rounds=2, shard_rows=100)
    fit_toxicity(docs.repartition(5), labels, settings=settings).save(
        spark, f"{tmp_path}/model.npz"
    )
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model.npz")
    refit_model = fit_toxicity(docs, labels, settings=settings)
    np.testing.assert_allclose(
        loaded_model.machine.parameters, refit_model.machine.parameters, atol=1e-12
    )
    assert "Exchange" not in get_physical_plan(score_toxicity(docs, loaded_model))


def test_edge_case_rows_and_empty_tables(spark):
    toxic_docs = make_documents(
        spark, [f"{prose(i, 40)} zorbclown" for i in range(100, 120)], range(100, 120)
    )
    docs = (
        make_edge_case_documents(spark)
        .unionByName(toxic_docs, allowMissingColumns=True)
        .withColumn("score", F.lit("old"))
    )
    label_rows = [
        *((i, 0) for i in range(20)),
        *((i, 2) for i in range(100, 120)),
        (100, 0),
        (5, None),
        (None, 1),
        (77, 1),
    ]
    labels = create_local_df(spark, label_rows, LABEL_SCHEMA).withColumns(
        {"text": F.lit("no input"), "label": F.lit("none either")}
    )
    model = fit_toxicity(docs, labels)
    rows = collect_rows(score_toxicity(docs, model))
    assert len(rows) == docs.count() and list(rows[0]) == [*docs.columns, "predicted"]
    assert all(
        row["predicted"] == ((row["doc_id"] or 0) >= 100) and 0 < row["score"] < 1
        for row in rows
    )
    assert len({(row["text"] or "", row["score"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )
    assert collect_rows(score_toxicity(docs.where("doc_id > 999"), model)) == []
    untrained_model = fit_toxicity(
        docs.where("doc_id > 999"), labels.where("doc_id > 999")
    )
    assert {
        row["score"] for row in collect_rows(score_toxicity(docs, untrained_model))
    } == {0.5}
    single_class_model = fit_toxicity(docs, labels.where("toxic = 0"))
    assert (
        max(
            row["score"]
            for row in collect_rows(score_toxicity(docs, single_class_model))
        )
        < 0.1
    )


def test_query_detects_held_out_toxic_documents(spark):
    tables_dir = get_tables_dir("sf0.1")
    scored_df = (
        toxicity_scores(spark, tables_dir)
        .where("held_out")
        .join(read_table(spark, tables_dir, "labels"), "doc_id")
    )
    held_out = to_sorted_pandas(scored_df, "doc_id")
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert (
        roc_auc(held_out.toxic, held_out.score) > 0.95
        and positive_rates[1] > 0.88
        and positive_rates[0] < 0.01
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    tables_dir = get_tables_dir("sf0.01")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    read_table(spark, tables_dir, "documents").drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_table(spark, tables_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == collect_by_id(
        toxicity_scores(spark, tables_dir)
    )

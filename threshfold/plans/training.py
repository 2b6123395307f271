"""Model training, selection and explainability queries for specimens, passengers, listings and interactions."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import create_local_df
from threshfold.jobs import specimens
from threshfold.jobs.automl import search_models
from threshfold.jobs.explanations import compute_feature_attributions
from threshfold.jobs.housing import NUMERIC_FEATURES, learn_price_intervals
from threshfold.jobs.optimizers import compare_optimizers
from threshfold.jobs.passengers import benchmark_survival
from threshfold.jobs.recommendations import recommend
from threshfold.models.classifiers import Problem, Training
from threshfold.models.forest import fit_forest, tree_shapes
from threshfold.models.least_squares import fit_least_squares
from threshfold.models.node_table import NODE_SCHEMA
from threshfold.operators.cleaning import union_sources
from threshfold.operators.splits import random_split
from threshfold.parallel import map_concurrently
from threshfold.scratch import checkpoint, new_scratch_path
from threshfold.sources.tables import read_table

# Fixed linear classifier for specimens: one row of weights and one intercept per species.
SPECIES_WEIGHTS = ((-1.0, 5.0, -4.0, -3.0), (0.0, 0.0, 0.0, 0.0), (1.0, 5.0, 3.0, 2.0))
SPECIES_INTERCEPTS = (5.905, 0.0, -35.303)
TYPICAL_SPECIMEN = (5.4, 2.4, 3.6, 1.3)

_ATTRIBUTION_SCHEMA = "request_id long, class_no int, prediction double, base_value double, attributions array<double>"


def classifier_train_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from four classifier types for every labelled specimen, flagging the best model."""
    run = specimens.select_classifier(
        read_table(spark, data_dir, "specimens"), new_scratch_path(spark, "selection")
    )
    return run.table("predictions")


def selected_model_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for the best classifier's probabilities on every held-out specimen."""
    specimens_df = read_table(spark, data_dir, "specimens")
    selection_run = specimens.select_classifier(
        specimens_df, new_scratch_path(spark, "selection"), folds=0
    )
    test_df, train_df = (
        selection_run.table("examples").filter(F.col("split") == split)
        for split in ("test", "train")
    )
    explanation_run = specimens.explain_classifier(
        test_df,
        train_df,
        selection_run.path("model"),
        new_scratch_path(spark, "explanation"),
    )
    attributions_df = explanation_run.table("attributions").join(test_df, "request_id")
    model_name = F.lit(selection_run.report()["best"])
    value_cols = ["probability", "base_value", "attributions"]
    return attributions_df.select(
        "request_id", "class_no", "species", model_name.alias("model_name"), *value_cols
    )


def _read_encoded_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled specimens with their raw measurements as features, since tree models need no scaling."""
    labelled_df = specimens.usable_specimens(
        read_table(spark, data_dir, "specimens"), labelled=True
    )
    return checkpoint(labelled_df.withColumnRenamed("features", "coded"))


def forest_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a full-depth random forest on all labelled specimens and return each tree's size and features."""
    train_df = _read_encoded_specimens(spark, data_dir)
    n_features = len(specimens.MEASUREMENTS)
    if train_df.isEmpty():
        return tree_shapes(create_local_df(spark, [], NODE_SCHEMA), n_features)
    forest = fit_forest(
        train_df,
        [specimens.KEY],
        specimens.LABEL,
        specimens.N_CLASSES,
        [0] * n_features,
    )
    return tree_shapes(forest.nodes(spark), n_features)


def tree_attributions_against_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values of a random forest and of boosted trees for every held-out specimen.

    The full training set is used as the background data.
    """
    problem = Problem([specimens.KEY], specimens.LABEL, specimens.N_CLASSES)
    model_names = ("forest", "boosted")
    split_df = random_split(
        _read_encoded_specimens(spark, data_dir), problem.key, strata=[problem.label]
    )
    train_df, test_df = (
        split_df.filter(F.col("split") == split) for split in ("train", "test")
    )
    training = Training(
        train_df, problem, train_df.count(), [0] * len(specimens.MEASUREMENTS)
    )

    def fit_and_explain(model_name: str) -> DataFrame:
        if not training.n_rows:
            return create_local_df(spark, [], _ATTRIBUTION_SCHEMA)
        return compute_feature_attributions(
            test_df,
            PipelineModel(specimens.CANDIDATES[model_name](training)),
            problem.key,
            train_df,
        )

    return union_sources(
        dict(zip(model_names, map_concurrently(spark, fit_and_explain, model_names))),
        "model_name",
    )


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for every labelled specimen."""
    run = specimens.cross_validate_specimens(
        read_table(spark, data_dir, "specimens"), new_scratch_path(spark, "folds")
    )
    return run.table("predictions")


def linear_attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for each logit of the fixed linear classifier."""
    specimens_df = read_table(spark, data_dir, "specimens")
    output_path = new_scratch_path(spark, "attributions")
    return specimens.explain_linear_model(
        specimens_df, output_path, SPECIES_WEIGHTS, SPECIES_INTERCEPTS
    ).table("importance")


def typicality(measurements: np.ndarray) -> np.ndarray:
    """Return a non-linear (Gaussian RBF) score that is 1 at ``TYPICAL_SPECIMEN`` and decays with distance from it."""
    offsets = measurements - TYPICAL_SPECIMEN
    return np.exp(-np.einsum("ij,ij->i", offsets, offsets) / 2)


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's Shapley value for every specimen's ``typicality`` score."""
    specimens_df = read_table(spark, data_dir, "specimens")
    output_path = new_scratch_path(spark, "shapley")
    return specimens.explain_model(specimens_df, output_path, typicality).table(
        "attributions"
    )


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact least squares regression of price on the listings' numeric features."""
    return fit_least_squares(
        read_table(spark, data_dir, "listings"),
        NUMERIC_FEATURES,
        "price_lakh",
        constant=True,
    )


def optimizer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark six gradient-based optimizers on a price regression."""
    feature_cols = ["area_sqft", "bedrooms", "bathrooms", "age_years"]
    output_path = new_scratch_path(spark, "optimizers")
    return compare_optimizers(
        read_table(spark, data_dir, "listings"), output_path, feature_cols, "price_lakh"
    ).table("results")


def housing_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the median price and an 80% prediction interval for every priced listing."""
    tables = [read_table(spark, data_dir, name) for name in ("listings", "amenities")]
    return learn_price_intervals(*tables, new_scratch_path(spark, "prices")).table(
        "predictions"
    )


def automl_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ten-trial hyperparameter search over boosted models of listing price."""
    listings = read_table(spark, data_dir, "listings")
    run = search_models(
        listings,
        new_scratch_path(spark, "search"),
        target="price_lakh",
        key="listing_id",
    )
    hyperparameter_cols = ["n_trees", "learning_rate", "max_depth"]
    return run.table("trials").select(
        "trial", "task", *hyperparameter_cols, "cv_score", "test_score", "is_best"
    )


def passenger_survival_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict raw and calibrated survival probabilities for liner and starship passengers."""
    run = benchmark_survival(
        read_table(spark, data_dir, "passengers"), new_scratch_path(spark, "passengers")
    )
    return run.table("predictions").select(
        "passenger_id", "dataset", "survived", "split", "p_raw", "p_calibrated"
    )


def recommend_retrieve_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten retrieved and reranked items for every returning user in the test period."""
    run = recommend(
        read_table(spark, data_dir, "interactions"),
        new_scratch_path(spark, "recommendations"),
    )
    detail_cols = ["retrieval_rank", "similarity", "ranker_score", "relevant"]
    return run.table("recommendations").select(
        "user_id", "final_rank", "item_id", *detail_cols
    )

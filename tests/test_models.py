"""Tests that evaluate models on held-out rows and check reported metrics against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import at, create_df, reference_roc_auc
from wardwatch.features.splits import select_split, with_split
from wardwatch.models import classifiers, inputs, queries, reconstruction
from wardwatch.models.scoring import score
from wardwatch.operators import lookup
from wardwatch.schema import CATEGORY_COLUMNS, SEVERITIES

CATEGORIES = list(CATEGORY_COLUMNS)


def to_pandas_by_row_no(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_no").sort_index()


def assert_valid_scores(
    scores_pdf: pd.DataFrame, input_pdf: pd.DataFrame, min_auc: float
) -> pd.DataFrame:
    """Assert that each input row has one valid score and test ROC AUC is at least `min_auc`. Return the test rows."""
    assert (
        scores_pdf.is_anomaly.to_dict() == input_pdf.is_anomaly.to_dict()
        and scores_pdf.index.is_unique
    )
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.prediction == (scores_pdf.score > 0.5)).all()
    test_pdf = scores_pdf[scores_pdf.split_name == "test"]
    assert reference_roc_auc(test_pdf.is_anomaly, test_pdf.score) >= min_auc
    return test_pdf


@pytest.mark.parametrize(
    ("encoding", "expected"),
    [
        ("indexes", [[0], [1], [2], [3], [3]]),
        ("indicators", [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]),
        ("rates", [[27 / 52], [25 / 51], [25 / 51], [0.5], [0.5]]),
    ],
)
def test_known_null_and_unseen_values_are_encoded(spark, encoding, expected):
    train_df = create_df(
        spark,
        [("b", 1, 2), ("a", 0, 1), ("", 0, 1)],
        "place string, is_anomaly int, weight int",
    )
    pipeline_model = inputs.fit_feature_pipeline(
        train_df, {}, ["place"], encoding, weight="weight"
    )
    encoded_rows = pipeline_model.transform(
        create_df(spark, [("b",), ("",), ("a",), ("new",), (None,)], "place string")
    ).collect()
    np.testing.assert_allclose(
        [row.features.toArray() for row in encoded_rows], expected
    )


@pytest.fixture(scope="module")
def many_places(spark):
    """Create two events for each of 3,000 locations, with high-severity events labelled as anomalies."""
    rows = [
        (
            n,
            "flu",
            at(977 * n),
            f"place {n // 2}",
            SEVERITIES[n % 3],
            None,
            int(n % 3 == 2),
        )
        for n in range(6_000)
    ]
    return create_df(spark, rows, "labelled_events")


@pytest.mark.parametrize("encoding", ["indexes", "indicators"])
def test_high_cardinality_locations_get_distinct_encodings(many_places, encoding):
    encoded_df = inputs.fit_feature_pipeline(
        many_places, {}, ["event_location"], encoding
    ).transform(many_places)
    assert encoded_df.select("features").distinct().count() == 3_000


def test_forest_and_reconstruction_models_handle_high_cardinality_locations(
    many_places, out
):
    forest = classifiers.train_anomaly_forest(many_places, trees=10, depth=3)
    assert (
        inputs.get_max_cardinality(forest.model) > 2_800
        and forest.report["roc_auc"] > 0.8
    )
    reconstruction.train_reconstruction_model(many_places, out)
    errors = to_pandas_by_row_no(
        reconstruction.flag_unusual_events(
            select_split(with_split(many_places), "train"), out
        )
    ).rebuild_error
    assert errors.min() >= 0 and errors.mean() < 1 - 32 / 3_008


def test_vocabulary_exceeding_broadcast_limit_raises(many_places, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1_000)
    with pytest.raises(ValueError, match="too many different values"):
        inputs.build_vocabularies(many_places, ["event_location"])


def test_standard_scaling_respects_row_weights(spark):
    rows = [
        ("a", 1_700_000_000, 1_000),
        ("b", 1_700_050_000, 3),
        ("c", 1_710_000_000, 1),
    ]
    train_df = create_df(spark, rows, "place string, seconds bigint, weight int")
    pipeline_model = inputs.fit_feature_pipeline(
        train_df, {"seconds": "seconds"}, ["place"], scaling="standard", weight="weight"
    )
    features = np.array(
        [
            row.features
            for row in pipeline_model.transform(train_df).collect()
            for _ in range(row.weight)
        ]
    )
    np.testing.assert_allclose(
        [features.mean(axis=0), features.std(axis=0, ddof=1)],
        [[0] * 4, [1] * 4],
        atol=1e-5,
    )


def test_truncated_solver_finds_top_eigenvectors_of_large_matrix():
    eigenvalues = np.append(np.linspace(5, 2, 4), np.linspace(1, 0, 996))
    eigenvectors = reconstruction._compute_top_eigenvectors(
        lambda vector: eigenvalues * vector, 1_000, 4
    )
    np.testing.assert_allclose(np.abs(eigenvectors[:4, ::-1]), np.eye(4), atol=1e-5)


def test_reconstruction_errors_match_dense_svd(spark, sample_dir):
    actual_pdf = to_pandas_by_row_no(
        queries.reconstruction_error_anomalies(spark, sample_dir)
    )
    input_pdf = (
        pd.read_parquet(f"{sample_dir}/labelled_events.parquet")
        .set_index("row_no")
        .sort_index()
    )
    input_pdf = input_pdf[input_pdf.event_time.notna()]
    assert list(actual_pdf.index) == list(input_pdf.index)

    calendar_features = {
        field: getattr(input_pdf.event_time.dt, field)
        for field in ("hour", "day", "month", "year")
    }
    features = (
        pd.get_dummies(input_pdf[CATEGORIES]).assign(**calendar_features).astype(float)
    )
    is_train = actual_pdf.split_name == "train"
    standardized = (
        (features - features[is_train].mean()) / features[is_train].std().replace(0, 1)
    ).to_numpy()
    components = np.linalg.svd(standardized[is_train], full_matrices=False).Vh[:32]
    errors = ((standardized - standardized @ components.T @ components) ** 2).mean(
        axis=1
    )
    np.testing.assert_allclose(actual_pdf.rebuild_error, errors, atol=1e-6)
    assert actual_pdf.threshold.unique() == pytest.approx(
        [np.quantile(errors[~is_train], 0.95)]
    )
    assert (
        actual_pdf.prediction == (actual_pdf.rebuild_error > actual_pdf.threshold)
    ).all()


def test_forest_trains_when_all_locations_are_unique(spark):
    rows = [
        (row_no, "flu", at(0), f"place {row_no}", "low", None, row_no % 2)
        for row_no in range(20)
    ]
    forest = classifiers.train_anomaly_forest(
        create_df(spark, rows, "labelled_events"), trees=3
    )
    assert forest.scores().where("score BETWEEN 0 AND 1").count() == len(rows)

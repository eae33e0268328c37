"""Tests for the passenger model-fitting jobs and the passenger output files."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from tabcast.plans.deliveries.csv_feeds import passenger_csv_ingest
from tabcast.plans.passengers import evaluation, exploration, features, sql, survival
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.schemas import SCHEMAS
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_sql,
    get_sample_data_dir,
    write_data,
)


@pytest.fixture
def out(spark, tmp_path):
    return JobOutputs(spark, tmp_path)


def read_model_inputs(data_dir, split):
    inputs = run_duckdb_sql(sql.PASSENGER_MODEL_INPUTS, data_dir).to_pandas()
    return inputs[inputs.split == split].set_index("passenger_id").sort_index()


def to_pandas_by_passenger(df):
    return df.toPandas().set_index("passenger_id").sort_index()


def assert_beats_majority_baseline(scores, labels):
    valid_mask = scores.notna() & labels.isin([0, 1])
    scores = scores[valid_mask]
    labels = labels[valid_mask]
    assert scores.between(0, 1).all()
    assert (
        np.mean((scores > 0.5) == labels) > max(labels.mean(), 1 - labels.mean()) + 0.05
    )
    assert np.mean((scores - labels) ** 2) < labels.var()


def test_reported_log_loss_is_consistent_with_coefficients(spark, awkward_data):
    train = read_model_inputs(awkward_data, "train").query(
        "is_complete and label in (0, 1)"
    )
    fit = (
        survival.survival_logistic_fit(spark, awkward_data).toPandas().set_index("term")
    )
    inputs = train.assign(intercept=1)[fit.index]
    probs = 1 / (1 + np.exp(-inputs @ fit.coefficient))
    loss = -np.log(np.where(train.label == 1, probs, 1 - probs)).mean()
    assert set(fit.training_rows) == {len(train)}
    assert list(fit.log_loss) == pytest.approx([loss] * 7, rel=1e-9)
    assert np.abs(inputs.T @ (probs - train.label) / inputs.abs().sum()).max() < 1e-5

    history = collect_sorted_rows(
        survival.classifier_training_history(spark, awkward_data)
    )
    steps, losses, _ = map(list, zip(*history))
    assert steps == list(range(len(steps)))
    assert losses == sorted(losses, reverse=True)
    assert losses[0] > losses[-1] == pytest.approx(loss)


def test_network_fit_beats_baseline_and_saves_model(spark, out):
    data_dir = get_sample_data_dir("sf0.001")
    train = read_model_inputs(data_dir, "train")
    result = to_pandas_by_passenger(
        survival.survival_network_fit(spark, data_dir, out.out_dir)
    )
    assert result.score.notna().equals(train.is_complete)
    assert_beats_majority_baseline(result.score, train.label)
    assert out.model("model").stages[-1].getLayers() == [6, 122, 32, 2]


def test_network_saves_history_and_rescores_without_training_data(spark, out, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    scored = survival.survival_network_prediction(spark, data_dir, out.out_dir)
    assert_beats_majority_baseline(
        to_pandas_by_passenger(scored).score, to_pandas_by_passenger(scored).survived
    )
    losses = [
        loss
        for _, loss in collect_sorted_rows(
            out.table("training_history"), "step_no", "log_loss"
        )
    ]
    assert len(losses) > 2 and losses == sorted(losses, reverse=True)
    assert out.table("agreement").first().agreement > 0.6

    for name in ("passengers_test", "passenger_labels"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    rescored = survival.survival_network_prediction(
        spark, str(tmp_path), model_dir=out.out_dir
    )
    assert collect_sorted_rows(rescored) == collect_sorted_rows(scored)


def test_prediction_job_uses_selected_classifier(spark, out):
    data_dir = get_sample_data_dir("sf0.001")
    scored = to_pandas_by_passenger(
        survival.survival_prediction(spark, data_dir, out.out_dir, "network")
    )
    assert_beats_majority_baseline(scored.score, scored.survived)
    assert out.model("model").stages[-1].getLayers() == [6, 122, 32, 2]
    assert out.table("training_accuracy").first().accuracy > 0.6
    with pytest.raises(ValueError, match="classifier"):
        survival.survival_prediction(spark, data_dir, out.out_dir, "forest")


def test_cross_validation_metrics_match_reference_solution(spark, awkward_data):
    train = read_model_inputs(awkward_data, "train").query(
        "is_complete and label in (0, 1)"
    )
    inputs = train[list(features.BASE_FEATURES)].assign(intercept=1).to_numpy()
    labels, expected = train.label.to_numpy(), []
    for fold in range(5):
        holdout, weights = train.index % 5 == fold, np.zeros(7)
        for _ in range(25):
            probs = 1 / (1 + np.exp(-inputs @ weights))
            hessian = inputs.T * (probs * (1 - probs) * ~holdout) @ inputs
            weights += np.linalg.solve(
                hessian, inputs.T @ ((labels - probs) * ~holdout)
            )
        majority_class = labels[~holdout].mean() > 0.5
        metrics = (
            (probs > 0.5) == labels,
            (probs - labels) ** 2,
            labels == majority_class,
        )
        expected.append(
            (fold, sum(~holdout), sum(holdout), *(m[holdout].mean() for m in metrics))
        )
    actual = collect_sorted_rows(
        survival.survival_holdout_accuracy(spark, awkward_data)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_cross_validation_metrics_are_null_with_single_fold(spark, tmp_path):
    # Synthetic passenger record.
    row = (-1, 1, 3, "Doe, Mr. J", "male", 30.0, 0, 0, "1", 7.0, None, "S")
    result = survival.survival_holdout_accuracy(
        spark, write_data(tmp_path, passengers_train=[row])
    )
    assert collect_sorted_rows(result) == [(4, 0, 1, None, None, None)]


def test_one_hot_encoding_enforces_max_levels(spark, awkward_data):
    with pytest.raises(ValueError, match="more than 3 levels"):
        features.passenger_one_hot(spark, awkward_data, max_levels=3)


def test_quarantine_records_file_name_and_line_number(spark, tmp_path, out):
    # Synthetic lines; the last one is deliberately truncated.
    texts = ["header", '7,3,"Doe, Mr. J",male,,0,0,007,7.25,,Q', '8,3,"Roe, Mrs']
    lines = [(10 + i, "test", "b.csv", i, text) for i, text in enumerate(texts, 1)]
    passenger_csv_ingest(
        spark, write_data(tmp_path / "in", csv_lines=lines), out.out_dir
    )
    assert collect_sorted_rows(
        out.table("accepted"), "passenger_id", "passenger_name"
    ) == [(7, "Doe, Mr. J")]
    quarantined = collect_sorted_rows(
        out.table("quarantine"), "file_name", "line_no", "line_text"
    )
    assert quarantined == [("b.csv", 3, texts[2])]


def test_encoded_model_beats_baseline_on_each_split(spark):
    data_dir = get_sample_data_dir("sf0.001")
    labels = run_duckdb_sql(sql.PASSENGER_UNION, data_dir).to_pandas()
    result = survival.survival_encoded_fit(spark, data_dir).toPandas().merge(labels)
    for _, split in result.groupby("split"):
        assert_beats_majority_baseline(split.score, split.survived)


def test_encoded_model_scores_all_passengers_with_non_null_parch(spark, awkward_data):
    passengers = run_duckdb_sql(sql.PASSENGER_UNION, awkward_data).to_pandas()
    result = (
        survival.survival_encoded_fit(spark, awkward_data).toPandas().merge(passengers)
    )
    assert len(result) == len(passengers)
    assert result.score.isna().equals(result.parch.isna())


def test_predictions_beat_baseline_on_test_set(spark):
    result = to_pandas_by_passenger(
        survival.survival_prediction(spark, get_sample_data_dir("sf0.001"))
    )
    assert_beats_majority_baseline(result.score, result.survived)


def test_prediction_job_reports_scoring_coverage_and_agreement(
    spark, awkward_data, out
):
    train, test = (
        read_model_inputs(awkward_data, split) for split in ("train", "test")
    )
    result = to_pandas_by_passenger(
        survival.survival_prediction(spark, awkward_data, out.out_dir)
    )
    assert result.score.notna().equals(test.is_complete)
    assert (
        out.table("scoring_coverage").first().unscored_rows == (~test.is_complete).sum()
    )
    excluded_mask = ~(train.is_complete & train.label.isin([0, 1]))
    assert out.table("training_accuracy").first().unscored_rows == excluded_mask.sum()

    valid_rows = result[result.survived.isin([0, 1]) & result.score.notna()]
    agreement = np.mean(valid_rows.survived == (valid_rows.score > 0.5))
    assert out.table("agreement").first().agreement == pytest.approx(agreement)
    file = next(Path(out.path("predictions")).glob("*.csv"))
    assert file.read_text().startswith("passenger_id,survived,survived_pre\n")


def test_feature_tables_have_same_columns_and_exclude_label(spark, awkward_data, out):
    features.passenger_feature_tables(spark, awkward_data, out.out_dir)
    indicators = {row.column_name for row in out.table("indicators").collect()}
    train = out.table("train_features")
    test = out.table("test_features")
    assert train.columns == test.columns
    assert set(train.columns) == {"passenger_id", "is_male", "parch", *indicators}
    assert out.table("train_labels").columns == ["passenger_id", "survived"]


def test_exploration_writes_all_sections(spark, awkward_data, out):
    exploration.passenger_exploration(spark, awkward_data, out.out_dir)
    sections = {
        "column_profiles": sql.PASSENGER_COLUMN_PROFILE,
        "age_histograms": sql.AGE_HISTOGRAMS,
        "port_shares": sql.EMBARKED_SHARES,
    }
    for name, statement in sections.items():
        assert_same_rows(
            out.table(name).toArrow(), run_duckdb_sql(statement, awkward_data)
        )


def test_attaching_predictions_preserves_input_columns(spark, awkward_data, out):
    evaluation.passenger_predictions_attach(spark, awkward_data, out.out_dir)
    assert out.table("passengers").columns == [
        *SCHEMAS["passengers_test"].names,
        "survived_pre",
    ]


def test_training_batches_include_each_passenger_once_per_epoch(spark, awkward_data):
    batches = features.training_batches(spark, awkward_data).toPandas()
    assert sorted(set(batches.epoch_no)) == list(range(20))
    for _, epoch in batches.groupby("epoch_no"):
        assert sorted(epoch.passenger_id) == list(range(-5, 300))
        assert sorted(epoch.batch_no * 8 + epoch.slot_no) == list(range(305))

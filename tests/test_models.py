"""Tests for model accuracy on held-out data and for data leakage."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit, when

from forgepulse.errors import NotConvergedError
from forgepulse.functions.times import parse_event_time
from forgepulse.models import classifiers, clusters, forecast, topics
from forgepulse.operators.commits import hourly_commit_counts
from forgepulse.queries import learning
from forgepulse.sources import dataset
from tests.builders import iso_timestamp, make_event, make_dataframe, make_push_event
from tests.compare import assert_rows, collect_tuples


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    mann_whitney_u = (
        scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return mann_whitney_u / (num_positives * (~labels).sum())


@pytest.mark.parametrize("dataset_name", ["sample_dir", "larger_dir"])
def test_forecast_beats_zero_and_previous_day_baselines(spark, request, dataset_name):
    result_pdf = as_pandas(
        learning.repo_commit_forecast(spark, request.getfixturevalue(dataset_name))
    )

    def mean_squared_log_error(predicted):
        return np.mean((np.log1p(predicted) - np.log1p(result_pdf.actual_commits)) ** 2)

    assert result_pdf.name.is_unique and (result_pdf.predicted_commits >= 0).all()
    assert mean_squared_log_error(result_pdf.predicted_commits) < min(
        mean_squared_log_error(0),
        0.8 * mean_squared_log_error(result_pdf.previous_commits),
    )


def test_forecast_does_not_leak_target_day_data(spark, awkward_dir):
    hourly_df = hourly_commit_counts(dataset.events(spark, awkward_dir))
    is_on_or_after_target = col("date_hour") >= lit("2024-03-17T00:00:00Z").cast(
        "timestamp"
    )
    with_target_df, without_target_df = (
        forecast.forecast_commits(df, date(2024, 3, 17)).drop("actual_commits")
        for df in (hourly_df, hourly_df.where(~is_on_or_after_target))
    )
    assert_rows(with_target_df, collect_tuples(without_target_df))


def test_forecast_from_single_day_treats_negative_and_null_sums_as_zero(spark):
    pushes = [
        make_push_event(1, "steady", iso_timestamp("10:00", 16), 3),
        make_push_event(2, "steady", iso_timestamp("10:00", 17), 5),
        make_push_event(3, "negative", iso_timestamp("10:00", 16), -2),
        make_push_event(4, "unsized", iso_timestamp("10:00", 16), None),
        make_push_event(5, "new", iso_timestamp("10:00", 17), 1),
    ]
    result_df = forecast.forecast_commits(
        hourly_commit_counts(make_dataframe(spark, pushes)), date(2024, 3, 17)
    )
    assert_rows(
        result_df,
        [("steady", 3, 5, 3.0), ("negative", 0, 0, 0.0), ("unsized", 0, 0, 0.0)],
    )


def test_clusters_are_compact_and_report_correct_centroid_distances(spark, sample_dir):
    result_pdf = as_pandas(learning.repo_activity_clusters(spark, sample_dir))
    features = np.log1p(result_pdf[clusters.ACTIVITIES])
    centroids = features.groupby(result_pdf.cluster_id).mean()
    all_sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = (
        (features - centroids.loc[result_pdf.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)

    assert set(result_pdf.cluster_id) <= set(range(8))
    assert list(result_pdf.squared_distance) == pytest.approx(
        list(assigned_sq_distances)
    )
    assert np.mean(assigned_sq_distances <= all_sq_distances.min(axis=1) + 1e-9) > 0.95
    assert (
        assigned_sq_distances.sum()
        < 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_groups_identical_points_and_deduplicates_events(spark):
    events = [
        make_push_event(1, "a"),
        make_push_event(1, "a"),
        make_event(2, None, "a"),
        make_push_event(3, "b"),
        make_event(4, "X", "b"),
        make_push_event(5, None),
    ]
    result_df = clusters.cluster_repositories(make_dataframe(spark, events))
    assert_rows(result_df, [(name, 1, 0, 0, 0, 1, 0, 0.0) for name in "ab"])


def test_classifier_detects_automated_pushes(spark, sample_dir):
    result_pdf = as_pandas(learning.automated_push_classifier(spark, sample_dir))
    assert result_pdf.id.is_unique and result_pdf.score.between(0, 1).all()
    assert area_under_roc(result_pdf.is_bot, result_pdf.score) > 0.8


def test_merge_model_meets_auc_threshold_and_is_calibrated(spark, larger_dir):
    result_pdf = as_pandas(learning.pull_request_merge_model(spark, larger_dir))
    assert result_pdf.id.is_unique
    assert area_under_roc(result_pdf.merged, result_pdf.merge_probability) > 0.65
    assert result_pdf.merge_probability.mean() == pytest.approx(
        result_pdf.merged.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "model", [classifiers.score_automated_pushes, classifiers.score_pull_request_merges]
)
def test_holdout_labels_do_not_affect_scores(spark, awkward_dir, model):
    events_df = dataset.events(spark, awkward_dir)
    is_holdout = parse_event_time() >= lit(learning.TRAIN_TEST_SPLIT_AT)
    bot_actor = col("actor").withField("login", concat("actor.login", lit("[bot]")))
    flipped_payload = col("payload").withField(
        "pull_request.merged", ~col("payload.pull_request.merged")
    )
    relabelled_df = events_df.withColumns(
        {
            "actor": when(
                is_holdout & (col("type") == "PushEvent"), bot_actor
            ).otherwise(col("actor")),
            "payload": when(is_holdout, flipped_payload).otherwise(col("payload")),
        }
    )
    original_scores, relabelled_scores = (
        {
            row_id: score
            for row_id, _, score in collect_tuples(
                model(df, learning.TRAIN_TEST_SPLIT_AT)
            )
        }
        for df in (events_df, relabelled_df)
    )
    assert original_scores and all(
        0 <= score <= 1 for score in original_scores.values()
    )
    assert relabelled_scores == pytest.approx(original_scores)


def test_pushes_are_scored_with_single_class_training_data(spark):
    pushes = [
        make_push_event(1),
        make_push_event(
            2, time=iso_timestamp("00:00", 14), messages=None, login="ci[bot]"
        ),
    ]
    result_df = classifiers.score_automated_pushes(
        make_dataframe(spark, pushes), learning.TRAIN_TEST_SPLIT_AT
    )
    assert_rows(result_df, [(2, True, 1 / 3)])


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(6)
    topic_vocabularies = [
        "table index column join cursor schema",
        "sprite enemy level camera shader sound",
    ]
    pushes = [
        make_push_event(
            event_id,
            f"r{event_id % 40}",
            messages=[
                " ".join(rng.sample(topic_vocabularies[event_id % 2].split(), 3))
                + " of the",
                None,
            ],
        )
        for event_id in range(400)
    ]
    pushes_without_words = [
        make_push_event(900, "wordless", messages=["1.2.3", ""]),
        make_push_event(901, "wordless", messages=None),
    ]
    topic_distributions = defaultdict(dict)
    for repo_name, _, words, share in collect_tuples(
        topics.repository_topics(
            make_dataframe(spark, pushes + pushes_without_words), topics=2
        )
    ):
        topic_distributions[repo_name][frozenset(words.split())] = share
    assert list(topic_distributions.pop("wordless").values()) == [0.5, 0.5]
    assert len(topic_distributions) == 40
    for repo_index in range(40):
        assert (
            topic_distributions[f"r{repo_index}"][
                frozenset(topic_vocabularies[repo_index % 2].split())
            ]
            > 0.9
        )
        assert sum(topic_distributions[f"r{repo_index}"].values()) == pytest.approx(1)


def test_topic_model_retains_rare_words_in_large_vocabulary(spark):
    def make_word(index):
        return "q" + str(index).translate(str.maketrans("0123456789", "abcdefghij"))

    messages = [
        " ".join(map(make_word, range(100 * event_id, 100 * event_id + 100)))
        for event_id in range(2_100)
    ]
    pushes = [
        make_push_event(event_id, f"r{event_id}", messages=[message])
        for event_id, message in enumerate(messages)
    ]
    shares_pdf = as_pandas(
        topics.repository_topics(make_dataframe(spark, pushes), topics=2)
    )
    max_shares = shares_pdf.groupby("repository").share.max()
    assert (
        len(max_shares) == 2_100
        and (max_shares > 0.5).all()
        and max_shares.mean() > 0.6
    )


def test_forecast_builds_examples_for_every_day_with_history(spark):
    days = [date(2024, 3, day) for day in range(1, 20)]
    daily_df = make_dataframe(
        spark, [("a", day, 1) for day in days], "name string, day date, commits long"
    )
    targets_df = forecast.build_examples(daily_df, days[16]).select("target")
    assert_rows(targets_df, [(day,) for day in days[1:17]])


@pytest.mark.parametrize(
    "query", [learning.automated_push_classifier, learning.pull_request_merge_model]
)
def test_classifier_logs_convergence_or_raises(
    spark, sample_dir, monkeypatch, caplog, query
):
    with caplog.at_level("INFO", classifiers.logger.name):
        query(spark, sample_dir)
    assert "converged" in caplog.text
    monkeypatch.setattr(classifiers, "GIVE_UP_AFTER", 2)
    with pytest.raises(NotConvergedError):
        query(spark, sample_dir)


@pytest.mark.parametrize(
    "query",
    [
        learning.repo_commit_forecast,
        learning.repo_activity_clusters,
        learning.automated_push_classifier,
        learning.pull_request_merge_model,
        learning.commit_message_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

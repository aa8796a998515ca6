"""Models are evaluated on held-out data and checked for target leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.helpers import collect_rows, run_reference_sql
from turnout.models import (
    attendance,
    city_clusters,
    event_city,
    forecast,
    topics,
    word_meanings,
)
from turnout.plans import learning
from turnout.plans.inputs import Inputs
from turnout.sources.tables import SCHEMAS

CATALOG_SCHEMA = (
    "event_id string, name string, description string, attending_count int, city string, "
    "start_time timestamp"
)


def predictions_by_event(predictions) -> dict:
    return {event_id: predicted for event_id, _, predicted in collect_rows(predictions)}


@pytest.fixture
def has_signal(data_dir, sample_dir) -> bool:
    """Whether the dataset has a learnable signal; the edge-case tables are random."""
    return data_dir == sample_dir


def test_attendance_model_beats_median_baseline(spark, data_dir, has_signal, folder):
    def relative_log_mae(rows) -> float:
        assert len(rows) == len(run_reference_sql(data_dir, "catalog_events"))
        assert all(math.isfinite(pred) and pred >= 0 for *_, pred in rows)
        actual, pred = np.log1p(
            [row[1:] for row in rows if row[1] is not None and row[1] >= 0]
        ).T
        return np.abs(pred - actual).mean() / np.abs(np.median(actual) - actual).mean()

    holdout_error = relative_log_mae(
        collect_rows(learning.predict_attendance(spark, data_dir, folder.path))
    )
    in_sample_df = attendance.score_events(
        Inputs(spark, data_dir).catalog, folder / "attendance_model"
    )
    assert relative_log_mae(collect_rows(in_sample_df)) < holdout_error
    assert holdout_error <= 0.9 or not has_signal


def test_attendance_prediction_has_no_target_leakage(frame):
    def predict(target_count: int | None) -> dict[str, float]:
        rows = [
            (str(n), f"fair {'xyz'[n % 3]}{n}", None, n, None, None) for n in range(12)
        ]
        rows.append(("own", "fair", None, target_count, None, None))
        return predictions_by_event(
            attendance.predict_attendance(frame(rows, CATALOG_SCHEMA))
        )

    with_null = predict(None)
    with_outlier = predict(2_000_000_000)
    assert with_null["own"] == pytest.approx(with_outlier["own"])
    assert with_null != pytest.approx(with_outlier)


def test_models_accept_single_event_with_null_fields(frame):
    catalog = frame([("1", None, "word", 0, None, None)], CATALOG_SCHEMA)
    assert collect_rows(attendance.predict_attendance(catalog)) == [("1", 0, 0.0)]
    assert collect_rows(topics.assign_topics(catalog)) == [("1", ["word"], 0)]


def test_fewer_descriptions_than_topics(frame):
    texts = ["jazz band", "Jazz band!", "food fair", "2024"]
    catalog = frame(
        [(text, None, text, None, None, None) for text in texts], CATALOG_SCHEMA
    )
    topic_by_event = predictions_by_event(topics.assign_topics(catalog))
    assert topic_by_event.keys() == set(texts[:3])
    assert (
        topic_by_event["jazz band"]
        == topic_by_event["Jazz band!"]
        != topic_by_event["food fair"]
    )


def test_city_inference_meets_accuracy_threshold(spark, data_dir, has_signal):
    rows = collect_rows(learning.infer_event_city(spark, data_dir))
    events = run_reference_sql(data_dir, "catalog_events")
    labels = {event[0]: (event[4] or "").strip(" ").lower() or None for event in events}
    assert sorted(row[:2] for row in rows) == sorted(labels.items())
    assert {pred for *_, pred in rows} <= set(labels.values()) - {None}
    assert (
        np.mean([city == pred for _, city, pred in rows if city]) >= 0.7
        or not has_signal
    )


def test_city_inference_has_no_target_leakage(frame):
    others = [
        ("a", "jazz", None, 1, "Oslo", None),
        ("b", "jazz", None, 1, "Lima", None),
    ]
    attendance_df = frame([], SCHEMAS["attendance"])

    def predict(
        name: str | None, city: str | None, other_events: list[tuple]
    ) -> str | None:
        catalog = frame(
            [*other_events, ("own", name, None, 1, city, None)], CATALOG_SCHEMA
        )
        return predictions_by_event(
            event_city.infer_event_city(catalog, attendance_df)
        )["own"]

    for name in ("jazz", None):
        assert (
            len(
                {predict(name, city, others) for city in ("Oslo", "Lima", "Rome", None)}
            )
            == 1
        )
    assert predict("jazz", "Rome", []) is None


def test_recommendations_beat_popularity_baseline(spark, data_dir, has_signal):
    start_times = {
        event[0]: event[5]
        for event in run_reference_sql(data_dir, "catalog_events")
        if event[5]
    }
    train = defaultdict(list)
    visits = [
        (start_times[e], e, person)
        for person, e in run_reference_sql(data_dir, "visits")
        if e in start_times
    ]
    for _, event, person in sorted(visits):
        train[person].append(event)
    holdout = {
        person: events.pop() for person, events in train.items() if len(events) >= 3
    }
    popularity = Counter(event for events in train.values() for event in events)
    popular = sorted(popularity, key=lambda event: (-popularity[event], event))

    recommendations = defaultdict(list)
    for person, rank, event in sorted(
        collect_rows(learning.recommend_events(spark, data_dir))
    ):
        recommendations[person].append(event)
        assert rank == len(set(recommendations[person]))
    assert recommendations.keys() <= train.keys()
    n_hits = n_baseline_hits = 0
    for person, seen in train.items():
        candidates = [event for event in popular[: len(seen) + 10] if event not in seen]
        assert all(
            event in popularity and event not in seen
            for event in recommendations[person]
        )
        assert len(recommendations[person]) == len(candidates[:10])
        n_hits += holdout.get(person) in recommendations[person]
        n_baseline_hits += holdout.get(person) in candidates[:10]
    assert n_hits >= 3 * n_baseline_hits or not has_signal


def test_topics_beat_round_robin_on_mutual_information(
    spark, data_dir, has_signal, folder
):
    words = run_reference_sql(data_dir, "clean_words")

    def mutual_information(assignments: dict[str, int]) -> float:
        joint = Counter((word, assignments[event]) for event, word in words)
        by_word = Counter(w for _, w in words)
        by_topic = Counter(assignments[e] for e, _ in words)
        return sum(
            n * math.log(n * len(words) / by_word[w] / by_topic[t])
            for (w, t), n in joint.items()
        )

    rows = sorted(
        collect_rows(learning.description_topics(spark, data_dir, folder.path))
    )
    assert [row[:2] for row in rows] == sorted(
        Counter(event for event, _ in words).items()
    )
    learned = {event: topic for event, _, topic in rows}
    saved_topics = {
        row[0] for row in collect_rows((folder / "topic_words").read_table())
    }
    assert set(learned.values()) == saved_topics <= set(range(20))
    round_robin = {row[0]: i % 20 for i, row in enumerate(rows)}
    assert (
        mutual_information(learned) >= 1.25 * mutual_information(round_robin)
        or not has_signal
    )


def test_cities_are_assigned_to_nearest_centroid(spark, data_dir):
    counts = defaultdict(Counter)
    lines = defaultdict(set)
    for line_no, *_, city, tag in run_reference_sql(data_dir, "line_interests"):
        counts[city][tag] += 1
        lines[city].add(line_no)
    names, n_lines, clusters, distances = zip(
        *collect_rows(learning.cluster_cities(spark, data_dir))
    )
    eligible = {
        city: len(line_nos)
        for city, line_nos in lines.items()
        if city and len(line_nos) >= 20
    }
    assert dict(zip(names, n_lines)) == eligible
    assert set(clusters) == set(range(min(6, len(names))))

    tags = sorted(set().union(*counts.values()))
    vectors = np.array([[counts[city][tag] for tag in tags] for city in names], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = np.array(
        [vectors[np.array(clusters) == n].mean(0) for n in sorted(set(clusters))]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(names)), clusters], abs=1e-6
    )
    assert distances == pytest.approx(centroid_distances.min(1), abs=1e-6)
    assert (
        np.square(distances).sum() <= 0.9 * np.square(vectors - vectors.mean(0)).sum()
    )


def test_cities_with_same_tag_distribution_share_a_cluster(frame):
    lines = [("a", ["x"], 30), ("b", ["x", "x", ""], 60), ("c", ["y"], 20)]
    lines += [("quiet", ["z"], 19), ("quiet", [""], 30), (None, ["z"], 30)]
    traffic = frame(lines, "city string, tags array<string>, n_lines bigint")
    rows = collect_rows(city_clusters.cluster_cities(traffic))
    assert sorted(rows) == [("a", 30, 0, 0.0), ("b", 60, 0, 0.0), ("c", 20, 1, 0.0)]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, has_signal):
    counts = Counter(
        (row[5], row[3])
        for row in run_reference_sql(data_dir, "line_interests")
        if row[3]
    )
    holdout_days = [max(day for _, day in counts) - timedelta(n) for n in range(7)]
    rows = collect_rows(learning.forecast_tag_demand(spark, data_dir))
    train_tags = {tag for tag, day in counts if day < holdout_days[-1]}
    actuals = [
        (tag, day, counts[tag, day]) for tag in train_tags for day in holdout_days
    ]
    assert sorted(row[:3] for row in rows) == sorted(actuals)
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in rows)
    error = sum(abs(actual - pred) for *_, actual, pred in rows)
    baseline_error = sum(
        abs(actual - counts[tag, day - timedelta(7)]) for tag, day, actual, _ in rows
    )
    assert error <= 0.9 * baseline_error or not has_signal


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_holdout(frame):
    days = [date(2024, 9, 2) + timedelta(n) for n in range(28)]
    seasonal = {day: 20 if day.weekday() >= 5 else 10 for day in days}
    observed = {**seasonal, days[9]: 500, **dict.fromkeys(days[21:], 999)}
    rows = [(tag, day, n) for day, n in observed.items() for tag in ("jazz", None)]
    result = forecast.forecast_tag_demand(
        frame(rows, "tag string, day date, n_lines bigint")
    )
    assert {row[1]: row[3] for row in collect_rows(result)} == {
        day: seasonal[day] for day in days[21:]
    }


def test_suggestions_match_tag_topic(frame):
    vocabularies = [
        [f"{topic}{n}" for n in range(8)] for topic in ("jazz", "food", "йога")
    ]
    filler = ["with", "our", "the", "2024", "free", "entry"]
    rng = np.random.default_rng(0)
    texts = [
        rng.permutation([*rng.choice(vocab, 5), *rng.choice(filler, 4)])
        for vocab in vocabularies * 150
    ]
    rows = [
        (str(n), None, " ".join(text), None, None, None) for n, text in enumerate(texts)
    ]
    catalog = frame([*rows, ("bare", None, None, None, None, None)], CATALOG_SCHEMA)
    tags = frame([("Jazz0",), ("йога3",), ("",), ("unheard-of",)], "tag string")

    suggestions = collect_rows(word_meanings.suggest_search_words(tags, catalog))
    assert Counter(row[0] for row in suggestions) == {"Jazz0": 5, "йога3": 5}
    for tag, _, word, _, n_new_events in suggestions:
        assert word != tag.lower() and word[:4] == tag.lower()[:4]
        assert n_new_events == sum(
            word in text and tag.lower() not in text for text in texts
        )


def test_suggests_synonym_that_never_cooccurs_with_tag(frame):
    rng = np.random.default_rng(1)
    texts = [
        " ".join([name, *(f"w{topic}x{n}" for n in rng.choice(12, 4, replace=False))])
        for topic in range(30)
        for name in [f"name{topic}", f"alias{topic}"] * 25
    ]
    rows = [(str(n), None, text, None, None, None) for n, text in enumerate(texts)]
    tags = frame([(f"name{topic}",) for topic in range(30)], "tag string")
    suggestions = word_meanings.suggest_search_words(tags, frame(rows, CATALOG_SCHEMA))
    actual = set(collect_rows(suggestions.select("tag", "word", "n_new_events")))
    assert {(f"name{n}", f"alias{n}", 25) for n in range(30)} <= actual


def brute_force_nearest_neighbours(
    vectors: list[tuple], query_terms: set[str], k: int
) -> set[tuple]:
    words = [word for word, _ in vectors]
    matrix = np.array([vector for _, vector in vectors])
    neighbours = set()
    for term in query_terms.intersection(words):
        scores = np.round(matrix @ matrix[words.index(term)], 5).tolist()
        top_k = sorted(
            (-score, word) for score, word in zip(scores, words) if word != term
        )[:k]
        neighbours |= {
            (term, word, -score, rank) for rank, (score, word) in enumerate(top_k, 1)
        }
    return neighbours


def test_suggestions_match_brute_force_nearest_neighbours(spark, frame, sample_dir):
    catalog = Inputs(spark, sample_dir).catalog
    vectors = collect_rows(
        word_meanings.build_word_vectors(
            word_meanings.compute_word_associations(catalog)
        )
    )
    tags = sorted(word for word, _ in vectors if word.isascii())[::10]
    suggestions = word_meanings.suggest_search_words(
        frame(list(zip(tags)), "tag string"), catalog
    )
    actual = collect_rows(suggestions.select("tag", "word", "similarity", "rank"))
    assert len(tags) > 100
    assert sorted(actual) == sorted(
        brute_force_nearest_neighbours(vectors, set(tags), 5)
    )


@pytest.mark.parametrize("block_size", [1, 16])
def test_nearest_words_and_tie_breaking_are_independent_of_block_size(
    frame, block_size
):
    rng = np.random.default_rng(2)
    vectors = [(f"w{n}", rng.choice([-0.5, 0.5], 4).tolist()) for n in range(60)]
    query_terms = {"unheard-of", *(word for word, _ in vectors[:20])}
    actual = word_meanings.find_nearest_words(
        frame(list(zip(query_terms)), "term string"),
        frame(vectors, "word string, vector array<float>"),
        k=5,
        block_size=block_size,
    )
    assert sorted(collect_rows(actual)) == sorted(
        brute_force_nearest_neighbours(vectors, query_terms, 5)
    )


def test_attendance_model_predicts_large_events_despite_outliers(frame):
    inliers = [("stadium final", 60_000), ("book club", 12)] * 100
    events = enumerate([*inliers, *[("book club", 2_000_000_000)] * 2])
    rows = [(str(n), name, f"w{n}", size, None, None) for n, (name, size) in events]
    predicted = predictions_by_event(
        attendance.predict_attendance(frame(rows, CATALOG_SCHEMA))
    )
    for n, (_, size) in enumerate(inliers):
        assert predicted[str(n)] == pytest.approx(size, rel=0.2)


def test_forecast_trains_on_full_history(frame):
    days = [date(2024, 7, 1) + timedelta(n) for n in range(12 * 7)]
    rows = [(None, day, 1000) for day in days]
    # A spike spans three of the four weeks before the holdout week.
    rows += [("jazz", day, 300 if 49 <= n < 70 else 10) for n, day in enumerate(days)]
    result = forecast.forecast_tag_demand(
        frame(rows, "tag string, day date, n_lines bigint")
    )
    assert [row[3] for row in collect_rows(result)] == pytest.approx([10] * 7)

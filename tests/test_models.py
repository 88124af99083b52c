"""Evaluate the models on held-out data and small synthetic histories."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.defaults import FIRST_DAY, FORECAST_DAY, LAST_DAY
from starledger.models import growth_shapes, inflated_stars, language_guess, week_ahead
from starledger.operators.readings import get_daily_readings
from starledger.schemas import CATALOG_ENTRY_SCHEMA, SIGHTING_SCHEMA
from starledger.sources.tables import CATALOG, SIGHTINGS
from tests.comparison import assert_same_table, run_sql
from tests.made_up_data import make_catalog_entry, make_df, make_sighting, write_tables


def load_january_readings(data_dir: str) -> dict[int, dict[int, int]]:
    """Return star counts for January 1-28, keyed by repo id and day of month."""
    table = run_sql(
        data_dir,
        """
        SELECT id, day(polled_at), arg_max(stars, seq) FROM repo_sightings
        WHERE stars >= 0 AND polled_at::DATE BETWEEN '2024-01-01' AND '2024-01-28' GROUP BY ALL
        """,
    )
    readings = defaultdict(dict)
    for id, day, stars in zip(*table.to_pydict().values()):
        readings[id][day] = stars
    return readings


def history(spark, curves: dict[int, list], forks_fn=lambda id, stars: stars // 10):
    """Build sightings from each repo's daily star counts. None marks a day with no poll."""
    rows = [
        make_sighting(1_000 * day + id, id, day, stars=stars, forks=forks_fn(id, stars))
        for id, curve in curves.items()
        for day, stars in enumerate(curve)
        if stars is not None
    ]
    return make_df(spark, rows, SIGHTING_SCHEMA)


def quality(spark, folder):
    return spark.read.parquet(str(folder / "quality")).first()


class TestLanguageGuess:
    def test_beats_majority_class_baseline_on_held_out_rows(
        self, spark, sample_data, tmp_path
    ):
        labels = dict(
            CATALOG.read(spark, sample_data).select("id", "language").collect()
        )
        labelled_ids = {
            id for id in labels if labels[id] not in (None, "Unknown", "null")
        }
        train_ids = {id for id in labelled_ids if id % 5}
        predictions = language_guess.predict_missing_language(
            spark, sample_data, folder=tmp_path
        )
        rows = predictions.collect()
        assert sorted(row.id for row in rows) == sorted(labels.keys() - train_ids)
        held_out = [row for row in rows if row.held_out]
        assert {row.id for row in held_out} == labelled_ids - train_ids
        ((majority_class, _),) = Counter(labels[id] for id in train_ids).most_common(1)
        accuracy = np.mean(
            [row.predicted_language == labels[row.id] for row in held_out]
        )
        assert (
            accuracy
            > np.mean([majority_class == labels[row.id] for row in held_out]) + 0.2
        )
        assert quality(spark, tmp_path).accuracy == pytest.approx(accuracy)

    def test_held_out_labels_do_not_leak_into_predictions(self, spark, awkward_data):
        catalog = CATALOG.read(spark, awkward_data)
        is_held_out = F.expr("id % 5 = 0 AND language NOT IN ('Unknown', 'null')")
        masked_language = F.when(is_held_out, "Other").otherwise(F.col("language"))
        predictions = language_guess.predict_languages(catalog)
        assert_same_table(
            language_guess.predict_languages(
                catalog.withColumn("language", masked_language)
            ),
            predictions,
        )
        assert all(0 <= row.confidence <= 1 for row in predictions.collect())

    def test_predicts_from_single_training_row(self, spark):
        entries = [
            make_catalog_entry(1, language=""),
            make_catalog_entry(2, full_name="", language=None),
        ]
        predictions = language_guess.predict_languages(
            make_df(spark, entries, CATALOG_ENTRY_SCHEMA)
        )
        assert [tuple(row) for row in predictions.collect()] == [(2, False, "", 1.0)]

    def test_rare_term_determines_prediction_with_many_terms_and_classes(
        self, foreign_spark
    ):
        def make_entry(id, language, description):
            return make_catalog_entry(
                id, full_name="a/b", language=language, description=description
            )

        entries = [
            make_entry(
                5 * index + 1,
                f"L{index}",
                " ".join(f"w{index}x{word}" for word in range(20)),
            )
            for index in range(1_000)
        ]
        catalog = make_df(
            foreign_spark,
            [*entries, make_entry(2, None, "w777x19 new")],
            CATALOG_ENTRY_SCHEMA,
        )
        (prediction,) = language_guess.predict_languages(catalog).collect()
        assert prediction.predicted_language == "L777"

    @pytest.mark.parametrize("terms_per_block", [20, 10**6])
    def test_predictions_match_naive_bayes_for_any_block_size(
        self, foreign_spark, monkeypatch, terms_per_block
    ):
        monkeypatch.setattr(language_guess, "TERMS_PER_BLOCK", terms_per_block)
        rng = np.random.default_rng(0)
        languages = ["C", "Go", "go", "Ñ"]
        entries = [
            make_catalog_entry(
                id,
                language=rng.choice([*languages, None]),
                description=" ".join(f"w{word}" for word in rng.zipf(1.3, id % 12)),
            )
            for id in [*range(300), 0, 5, 10]
        ]
        catalog = make_df(foreign_spark, entries, CATALOG_ENTRY_SCHEMA)
        class_counts = Counter()
        term_counts = defaultdict(Counter)
        test_terms = defaultdict(list)
        tokenized_df = catalog.select("id", "language", language_guess.terms())
        for id, language, terms in tokenized_df.collect():
            if language and id % 5:
                class_counts[language] += 1
                term_counts[language].update(terms)
            else:
                test_terms[id, bool(language)] += terms
        vocabulary = set().union(*term_counts.values())
        smoothing = language_guess.SMOOTHING

        def compute_class_score(language, terms):
            total = term_counts[language].total() + smoothing * len(vocabulary)
            likelihoods = [
                (term_counts[language][term] + smoothing) / total
                for term in terms
                if term in vocabulary
            ]
            return class_counts[language] * math.prod(likelihoods)

        predictions = language_guess.predict_languages(catalog).collect()
        assert sorted(prediction[:2] for prediction in predictions) == sorted(
            test_terms
        )
        for prediction in predictions:
            scores = [
                compute_class_score(language, test_terms[prediction[:2]])
                for language in languages
            ]
            assert prediction.predicted_language == languages[np.argmax(scores)]
            assert prediction.confidence == pytest.approx(max(scores) / sum(scores))

    def test_breaks_ties_by_language_sort_order_when_all_terms_are_unseen(self, spark):
        entries = [
            make_catalog_entry(1, language="ada"),
            make_catalog_entry(2, language="Zig"),
            make_catalog_entry(3, full_name="other/thing", language=None),
        ]
        predictions = language_guess.predict_languages(
            make_df(spark, entries, CATALOG_ENTRY_SCHEMA)
        )
        assert [tuple(row) for row in predictions.collect()] == [(3, False, "Zig", 0.5)]

    def test_returns_no_predictions_without_training_rows(self, spark):
        catalog = make_df(
            spark,
            [make_catalog_entry(5), make_catalog_entry(6, language=None)],
            CATALOG_ENTRY_SCHEMA,
        )
        assert language_guess.predict_languages(catalog).collect() == []


class TestWeekAhead:
    def test_forecast_beats_persistence_baseline(
        self, spark, large_sample_data, tmp_path
    ):
        readings = load_january_readings(large_sample_data)
        rows = week_ahead.forecast_stars(
            spark, large_sample_data, folder=tmp_path
        ).collect()
        assert {row[:2] for row in rows} == {
            (id, r[21]) for id, r in readings.items() if 21 in r
        }
        baseline, forecast, actual = np.log1p(
            [(*row[1:], readings[row.id][28]) for row in rows if 28 in readings[row.id]]
        ).T
        log_mae = np.abs(forecast - actual).mean()
        assert log_mae < 0.7 * np.abs(baseline - actual).mean()
        assert quality(spark, tmp_path).error == pytest.approx(log_mae)

    def test_breakout_probabilities_beat_constant_baseline(
        self, spark, large_sample_data, tmp_path
    ):
        readings = load_january_readings(large_sample_data)
        predictions = week_ahead.predict_breakout_repos(
            spark, large_sample_data, folder=tmp_path
        )
        rows = predictions.collect()
        candidate_ids = {
            id for id, stars in readings.items() if 21 in stars and stars[21] <= 500
        }
        assert {row.id for row in rows} == candidate_ids
        eval_rows = [row for row in rows if 28 in readings[row.id]]
        probabilities = np.array([row.probability for row in eval_rows])
        labels = np.array([readings[row.id][28] > 500 for row in eval_rows])
        brier_score = np.square(probabilities - labels).mean()
        assert brier_score < 0.7 * labels.var()
        assert quality(spark, tmp_path).error == pytest.approx(brier_score)

    def test_future_sightings_do_not_leak_into_examples(self, spark, awkward_data):
        sightings = SIGHTINGS.read(spark, awkward_data)
        past_sightings = sightings.filter(
            "polled_at < TIMESTAMP '2024-01-22 00:00:00Z'"
        )
        assert_same_table(
            week_ahead.growth_examples(sightings, FORECAST_DAY),
            week_ahead.growth_examples(past_sightings.distinct(), FORECAST_DAY),
        )

    @pytest.mark.parametrize(
        "curves",
        [
            {1: [None] * 20 + [40]},
            {1: [40] * 21, 2: [0] * 21},
            {1: [None] * 13 + [400] + [None] * 6 + [600], 2: [None] * 20 + [3]},
            {1: [0, 2**63 - 1, 0] * 7, 2: [500, 501] * 11, 3: [2**62] * 20 + [0]},
        ],
        ids=["nothing to learn from", "no change", "one example", "wild swings"],
    )
    def test_predictions_stay_in_range_for_edge_case_histories(self, spark, curves):
        examples = week_ahead.growth_examples(history(spark, curves), FORECAST_DAY)
        forecasts = week_ahead.forecast(examples, FORECAST_DAY).collect()
        probabilities = week_ahead.predict_breakout_probabilities(
            examples, FORECAST_DAY
        ).collect()
        assert len(forecasts) == len(curves) and probabilities
        assert all(0 <= row.forecast < math.inf for row in forecasts)
        assert all(0 <= row.probability <= 1 for row in probabilities)


class TestGrowthShapes:
    @pytest.mark.parametrize(
        "data", ["sample_data", "large_sample_data", "awkward_data"]
    )
    def test_clusters_are_compact_and_centroid_distances_are_correct(
        self, request, spark, data
    ):
        data_dir = request.getfixturevalue(data)
        expected = {}
        for id, readings in sorted(load_january_readings(data_dir).items()):
            if len(readings) >= 14 and len(set(readings.values())) > 1:
                curve = [readings[min(readings)]]
                for day in range(2, 29):
                    curve.append(readings.get(day, curve[-1]))
                expected[id] = (np.array(curve) - min(curve)) / np.ptp(curve)
        rows = sorted(growth_shapes.cluster_growth_shapes(spark, data_dir).collect())
        assert [row.id for row in rows] == list(expected)

        curves = np.array([*expected.values()])
        labels = np.array([row.cluster_id for row in rows])
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [curves[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = np.linalg.norm(curves[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels]
        assert [row.distance for row in rows] == pytest.approx(assigned_distances)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        if data != "awkward_data":
            assert (
                np.square(assigned_distances).sum()
                < 0.5 * np.square(curves - curves.mean(axis=0)).sum()
            )

    @pytest.mark.parametrize("shapes", [1, 2, 4])
    def test_near_identical_curves_form_separate_clusters(self, spark, shapes):
        curves = {id: [0, min(id, shapes - 1), *[10**9] * 12] for id in range(40)}
        readings = get_daily_readings(history(spark, curves))
        scaled_curves = growth_shapes.build_star_curves(readings, FIRST_DAY, LAST_DAY)
        rows = growth_shapes.cluster_curves(scaled_curves).collect()
        assert len({row.cluster_id for row in rows}) == shapes


class TestInflatedStars:
    def test_inflated_spikes_score_above_organic_spikes_and_stale_readings(self, spark):
        reverted_id, flat_forks_id, organic_id, stale_id, short_history_id = range(
            100, 105
        )
        steady_curves = {
            id: [300 + (id % 9) * day for day in range(20)] for id in range(40)
        }
        spike_curve = [300 + day + 2_000 * (day > 9) for day in range(20)]
        anomalous_curves = {
            reverted_id: spike_curve[:15] + [320] * 5,
            flat_forks_id: spike_curve,
            organic_id: spike_curve,
            stale_id: [900] * 10 + [200] + [901] * 8 + [200],
            short_history_id: [10, 5_000],
        }
        sightings = history(
            spark,
            steady_curves | anomalous_curves,
            lambda id, n: 30 if id == flat_forks_id else n // 10,
        )
        catalog = make_df(
            spark,
            [make_catalog_entry(organic_id, stargazers_count=2_400)],
            CATALOG_ENTRY_SCHEMA,
        )

        scores = inflated_stars.score_inflation(sightings, catalog)
        rows = scores.orderBy(F.desc("score")).collect()

        assert {row.id for row in rows} == (steady_curves | anomalous_curves).keys()
        assert {row.id for row in rows if row.suspicious} == {
            reverted_id,
            flat_forks_id,
        }
        assert {rows[2].id, rows[3].id} == {organic_id, short_history_id} and rows[
            4
        ].score < 0.1

    def test_detects_inflation_in_short_histories(self, spark, tmp_path):
        (
            inflated_id,
            inflated_after_polls_id,
            organic_id,
            unpolled_id,
            invalid_reading_id,
        ) = range(5)
        curves = dict.fromkeys([inflated_id, organic_id], [50, 51, 52, 50_000])
        curves |= {inflated_after_polls_id: [None] * 3 + [50], invalid_reading_id: [-1]}
        sightings_df = history(
            spark, curves, lambda id, stars: stars // 10 if id == organic_id else 0
        )
        overrides = {
            "created_at": datetime(2024, 1, 1, tzinfo=UTC),
            "stargazers_count": 50_000,
        }
        catalog = [
            make_catalog_entry(id, forks_count=5_000 * (id == organic_id), **overrides)
            for id in range(5)
        ]
        sightings = sightings_df.toArrow().to_pylist()
        data_dir = write_tables(
            tmp_path, repo_catalog=catalog, repo_sightings=sightings
        )
        trending_df = inflated_stars.vetted_trending_repos(spark, data_dir).select(
            "id", "assessed"
        )
        assert dict(trending_df.collect()) == {
            organic_id: True,
            unpolled_id: False,
            invalid_reading_id: False,
        }

    def test_scores_agree_with_moderator_labels(self, spark, large_sample_data):
        reviews = spark.read.parquet(
            f"{large_sample_data}/star_reviews.parquet"
        ).dropna()
        scores = inflated_stars.detect_inflated_stars(spark, large_sample_data)
        rows = scores.join(reviews, "id").collect()
        inflated_scores, organic_scores = (
            [row.score for row in rows if row.bought is label]
            for label in (True, False)
        )
        auc = np.greater.outer(inflated_scores, organic_scores).mean()
        assert auc > 0.85

    def test_suspicious_repo_is_replaced_by_next_ranked_repo(self, spark, tmp_path):
        created_at = datetime(2024, 1, 1, tzinfo=UTC)
        catalog = [make_catalog_entry(id, created_at=created_at) for id in range(12)]
        sightings = [
            make_sighting(
                100 * day + id, id, day, stars=5_000 if (id, day) == (3, 5) else 600
            )
            for id in range(12)
            for day in range(10)
        ]
        data_dir = write_tables(
            tmp_path, repo_catalog=catalog, repo_sightings=sightings
        )
        trending_rows = (
            inflated_stars.vetted_trending_repos(spark, data_dir)
            .orderBy("place")
            .collect()
        )
        assert [row.id for row in trending_rows] == [0, 1, 2, *range(4, 11)]

    def test_scores_stay_in_range_on_dirty_data(self, foreign_spark, awkward_data):
        rows = inflated_stars.detect_inflated_stars(
            foreign_spark, awkward_data
        ).collect()
        assert len({row.id for row in rows}) == len(rows) > 0
        assert all(0 <= row.score <= 1 and row.suspicious is not None for row in rows)

"""Tests for the models, using brute-force reference implementations and held-out dates."""

import math
from datetime import date
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.models import day_types, demand, price
from halfhourly.operators.frames import literal_table
from halfhourly.plans import facts, latest
from halfhourly.queries import models
from halfhourly.queries.inputs import latest_values
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.table import Table
from tests.samples import column, rows

PRICE_SCHEMA = "system_buy_price double, national_demand double, renewable_perc double"


@pytest.fixture(scope="module")
def resolved(spark, medium_tables):
    resolver = latest_values(spark, medium_tables, *latest.RESOLUTIONS)
    return cache(lambda resolution: checkpointed(resolver(resolution)))


@pytest.fixture(scope="module")
def fact(resolved):
    return checkpointed(facts.measured_half_hours(resolved))


def stored(spark, base_dir, table_name):
    return Table(spark, f"{base_dir}/{table_name}").read()


def mean_absolute_error(df, predicted_col, actual_col) -> float:
    return df.agg(
        F.avg(F.abs(F.col(predicted_col) - F.col(actual_col)).cast("double"))
    ).first()[0]


@pytest.mark.parametrize("noise, worst_spike", [(1, 0), (15, 1e11), (5000, 0)])
def test_robust_fit_matches_iteratively_reweighted_least_squares(
    spark, noise, worst_spike
):
    rng = np.random.default_rng(0)
    design = np.c_[np.ones(200), rng.uniform(18, 45, 200), rng.uniform(0, 80, 200)]
    prices = design @ [20, 4, -1] + noise * rng.standard_t(2, 200)
    prices[0] += worst_spike
    records = [
        (float(y), float(x[1] * 1000), float(x[2])) for y, x in zip(prices, design)
    ]
    fit = price.robust_price_fit(
        literal_table(spark, [*records, (1.0, None, 1.0)], PRICE_SCHEMA)
    ).first()

    weights = np.ones(200)
    for _ in range(5000):
        coefficients = np.linalg.solve(
            design.T * weights @ design, design.T * weights @ prices
        )
        errors = np.abs(prices - design @ coefficients)
        weights = 20 / np.maximum(errors, 20)
    huber_loss = np.where(errors <= 20, errors**2 / 2, 20 * (errors - 10)).mean()
    assert list(fit) == pytest.approx([200, *coefficients, huber_loss], rel=1e-7)


@pytest.mark.parametrize(
    "table",
    [
        [],
        [(50.0, 20000.0, 10.0), (60.0, 30000.0, 40.0)],
        [(float(n * n), 20000.1, float(n)) for n in range(9)],
        [(float(n * n), 20000.1 + 700 * n, 50 - 0.3 * n) for n in range(9)],
    ],
    ids=["no rows", "two rows", "constant", "collinear"],
)
def test_underdetermined_fit_returns_only_row_count(spark, table):
    fit = price.robust_price_fit(literal_table(spark, table, PRICE_SCHEMA))
    assert rows(fit) == [(len(table), None, None, None, None)]


def test_demand_model_outperforms_published_forecast(spark, tmp_path, fact, resolved):
    predictions = demand.train_and_test(
        fact, resolved(latest.DEMAND_FORECAST), str(tmp_path)
    )
    metrics = stored(spark, tmp_path, "test_error").first()
    assert metrics.n_test == predictions.count() >= 200
    assert metrics.model_mae == pytest.approx(
        mean_absolute_error(predictions, "predicted", "actual")
    )
    assert metrics.baseline_mae == pytest.approx(
        mean_absolute_error(predictions, "published_forecast", "actual")
    )
    assert metrics.model_mae < 0.8 * metrics.baseline_mae


def test_price_model_outperforms_median_without_leakage_from_last_hour(
    spark, tmp_path, fact, resolved
):
    forecasts = resolved(latest.DEMAND_FORECAST)
    predictions = price.train_and_test(fact, forecasts, str(tmp_path))
    metrics = stored(spark, tmp_path, "test_error").first()
    assert metrics.model_mae == pytest.approx(
        mean_absolute_error(predictions, "predicted", "actual")
    )
    assert metrics.model_mae < 0.7 * metrics.baseline_mae

    start_time, predicted = rows(predictions, "start_time", "predicted")[100]
    cutoff = clock.add_seconds(F.lit(start_time), -clock.SECONDS_PER_HOUR)

    def perturb_after_cutoff(df, time_col, columns):
        noise = F.when(F.col(time_col) > cutoff, 999).otherwise(0)
        return df.withColumns({name: F.col(name) + noise for name in columns})

    perturbed = price.train_and_test(
        perturb_after_cutoff(fact, "start_time", price.MEASURES),
        perturb_after_cutoff(forecasts, "publish_time", ["national_demand_forecast"]),
        str(tmp_path),
    )
    assert rows(perturbed, "start_time", "predicted")[100] == (
        start_time,
        pytest.approx(predicted),
    )


def test_day_clustering_converges(spark, tmp_path, fact):
    table = Table(spark, str(tmp_path))
    days, means, clusters, distances = zip(*rows(day_types.cluster_days(fact, table)))
    demand_by_day = {}
    for day, _, value in rows(fact, "settlement_date", "start_time", "national_demand"):
        demand_by_day.setdefault(day, []).extend(
            [] if value is None else [float(value)]
        )
    assert list(days) == [
        day for day, values in demand_by_day.items() if len(values) == 48
    ]

    profiles, clusters = np.array([demand_by_day[day] for day in days]), np.array(
        clusters
    )
    centroids = np.array(
        [profiles[clusters == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert means == pytest.approx(profiles.mean(axis=1))
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (np.diff(centroids.mean(axis=1)) > 0).all()
    assert (
        np.square(distances).sum()
        < np.square(profiles - profiles.mean(axis=0)).sum() / 2
    )
    assert np.allclose(column(table.read().orderBy("cluster_id"), "centre"), centroids)


@pytest.mark.parametrize(
    "levels, clusters", [([], []), ([9, 5, 9, 9, 5], [2, 1, 2, 2, 1])]
)
def test_fewer_than_k_distinct_profiles_each_get_a_cluster(
    spark, tmp_path, levels, clusters
):
    half_hours = [
        (date(2025, 1, day), period, level)
        for day, level in enumerate([*levels, None], start=1)
        for period in range(1, 49)
    ]
    schema = "settlement_date date, settlement_period int, national_demand int"
    demand_df = literal_table(spark, half_hours, schema)
    clustered_df = day_types.cluster_days(demand_df, Table(spark, str(tmp_path)))
    assert [row[2:] for row in rows(clustered_df)] == [
        (cluster, 0) for cluster in clusters
    ]


def test_day_clustering_raises_if_not_converged(spark, fact, tmp_path, monkeypatch):
    monkeypatch.setattr(day_types, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(day_types, "_MAX_STARTS", 1)
    with pytest.raises(ArithmeticError, match="converged"):
        day_types.cluster_days(fact, Table(spark, str(tmp_path)))

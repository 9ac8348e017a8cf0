"""Test sketch estimates against exact results and evaluate models on holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from tenant_lake.analytics import queries as reports
from tenant_lake.analytics.sketches import (
    PERCENTILES,
    monthly_viewers,
    store_viewer_sketches,
    viewer_sketch_table,
)
from tenant_lake.models import queries as models
from tests.builders import DAY_1, at, multiset, activity_event, snapshot, table, user
from tests.comparison import run_sql

CUTOFF = date(2024, 2, 26)

VIEWS_SQL = """
    WITH firsts AS (
        FROM activity_events
        QUALIFY row_number() OVER (PARTITION BY client, event_id ORDER BY landed_at) = 1
    ), views AS (FROM firsts WHERE activity = 'ViewReport')
"""


def edge_case_tables(last_day: date = date(2024, 3, 10)) -> dict[str, list[tuple]]:
    """Generate random views and charges with null and empty IDs, duplicates and one hot report."""
    rng, events, charges = Random(5), [], []
    for n in range(6000):
        event_time = at("2024-01-01") + timedelta(minutes=rng.randrange(70 * 24 * 60))
        ids = {
            "user_id": rng.choice(
                [None, "", *(f"u{rng.randrange(900)}" for _ in range(20))]
            ),
            "object_id": rng.choice(
                [None, "hot", "hot", f"r{int(rng.expovariate(0.02))}"]
            ),
            "workspace_id": rng.choice([None, "", "w1", f"w{rng.randrange(50)}"]),
        }
        amount = Decimal(rng.randint(-(10**6), 10**17)) / 10**6
        amount = rng.choice([None, Decimal(0), *[amount] * 8])
        labels = None, None, rng.choice([None, "", "Compute"])
        if event_time.date() <= last_day:
            events += [activity_event(f"e{n}", event_time.isoformat(), **ids)] * (
                1 + n % 2
            )
            charges.append(
                (n, "acme", f"s{n % 40}", event_time, event_time, *labels, amount)
            )
    return {"activity_events": events, "usage_records": charges}


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, make_inputs):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return make_inputs(**edge_case_tables()).folder


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    return str(data_root / request.param)


def exact_results(sql, folder):
    return list(zip(*(column.to_pylist() for column in run_sql(sql, folder).columns)))


def test_approx_distinct_viewers_is_within_tolerance(spark, folder):
    sql = """SELECT client, month, if(grouping(workspace_id) = 0, 'workspace', 'client'),
                    workspace_id, count(*), count(DISTINCT user_id)
             FROM (SELECT *, date_trunc('month', creation_time)::DATE AS month FROM views)
             WHERE user_id IS NOT NULL GROUP BY client, month, ROLLUP (workspace_id)"""
    exact = {row[:-1]: row[-1] for row in exact_results(VIEWS_SQL + sql, folder)}
    estimates = {
        row[:-1]: row[-1]
        for row in multiset(reports.approx_distinct_viewers(spark, folder))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_cost_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = """SELECT usage_ts::DATE AS day, meter_category, coalesce(sum(cost_amount), 0)
             FROM usage_records GROUP BY day, meter_category, client, subscription_id ORDER BY 3"""
    exact = defaultdict(list)
    for day, category, cost in exact_results(sql, folder):
        exact[day.replace(day=1), category].append(cost)
    rows = reports.approx_cost_percentiles(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        values = exact[row.month_start, row.meter_category]
        assert (row.value_count, row.min_cost, row.max_cost) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in PERCENTILES.items():
            assert row[name] in values
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.005) * len(values) - 1
            )


def test_approx_heavy_reports_returns_only_heavy_hitters(spark, folder):
    sql = """SELECT client, object_id, (sum(count(*)) OVER (PARTITION BY client))::BIGINT, count(*)
             FROM views WHERE object_id IS NOT NULL GROUP BY client, object_id"""
    exact = {row[:-1]: row[-1] for row in exact_results(VIEWS_SQL + sql, folder)}
    estimates = {
        row[:-1]: row[-1]
        for row in multiset(reports.approx_heavy_reports(spark, folder))
    }
    assert {
        key for key, count in exact.items() if count >= 0.02 * key[2]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert abs(estimate - exact[key]) <= 0.01 * key[2] <= exact[key]


def test_recommendations_outperform_popularity_baseline(spark, sample):
    sql = f"""SELECT client, user_id, object_id, min(creation_time) < '{CUTOFF}' FROM views
              WHERE user_id IS NOT NULL AND object_id IS NOT NULL GROUP BY ALL"""
    train = defaultdict(set)
    viewer_counts = defaultdict(lambda: defaultdict(int))
    holdout = set()
    for client, user_id, report, is_train in exact_results(VIEWS_SQL + sql, sample):
        if is_train:
            train[client, user_id].add(report)
            viewer_counts[client][report] += 1
        else:
            holdout.add((client, user_id, report))
    popular = {
        client: sorted(counts, key=lambda r: (-counts[r], r))
        for client, counts in viewer_counts.items()
    }
    recommendations = defaultdict(list)
    for client, user_id, *recommendation in sorted(
        multiset(models.report_recommendations(spark, sample))
    ):
        recommendations[client, user_id].append(recommendation)

    hits = baseline_hits = 0
    for viewer, seen in train.items():
        unseen = [report for report in popular[viewer[0]] if report not in seen]
        ranks, report_ids, scores = (
            [row[n] for row in recommendations[viewer]] for n in range(3)
        )
        assert ranks == list(range(1, len(unseen[:5]) + 1))
        assert len(set(report_ids) & set(unseen)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += sum((*viewer, report) in holdout for report in report_ids)
        baseline_hits += sum((*viewer, report) in holdout for report in unseen[:5])
    assert hits >= 1.25 * baseline_hits > 0


def test_forecast_outperforms_mean_baseline(spark, sample):
    forecast = models.spend_forecast(spark, sample).toArrow().to_pandas()
    actual = forecast.actual_cost.astype(float)
    relative_mae = (forecast.forecast_cost - actual).abs().sum() / (
        forecast.baseline_cost - actual
    ).abs().sum()
    horizons = forecast.groupby(["client", "subscription_id"]).forecast_cost.count()
    assert set(horizons) == {14}
    assert relative_mae <= (0.85 if len(horizons) >= 30 else 1.1)


def test_lapse_prediction_meets_auc_threshold(spark, sample):
    viewers = models.viewer_lapse_prediction(spark, sample).toArrow().to_pandas()
    n_lapsed = viewers.has_lapsed.sum()
    n_retained = (~viewers.has_lapsed).sum()
    mean_rank = viewers.lapse_score.rank()[viewers.has_lapsed].mean()
    roc_auc = (mean_rank - (n_lapsed + 1) / 2) / n_retained
    assert viewers.lapse_score.between(0, 1).all()
    assert roc_auc >= (0.78 if min(n_lapsed, n_retained) >= 500 else 0.7)


def test_segments_explain_most_feature_variance(spark, sample):
    viewers = models.viewer_segments(spark, sample).toArrow().to_pandas()
    shares = viewers.filter(like="_share")
    inertia = (
        ((shares - shares.groupby(viewers.segment_no).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(viewers.segment_no) == {0, 1, 2, 3}
    assert inertia <= 0.35 * ((shares - shares.mean()) ** 2).sum().sum()


@pytest.mark.parametrize(
    "model",
    [
        models.report_recommendations,
        models.spend_forecast,
        models.viewer_lapse_prediction,
    ],
)
def test_holdout_data_does_not_leak_into_predictions(spark, make_inputs, model):
    with_holdout, without_holdout = (
        multiset(
            model(spark, make_inputs(**tables).folder).drop("actual_cost", "has_lapsed")
        )
        for tables in (edge_case_tables(), edge_case_tables(CUTOFF - timedelta(days=1)))
    )
    assert with_holdout == without_holdout != {}


def test_injected_anomalies_rank_first_with_expected_reason(spark, make_inputs):
    anomalies = {
        "hours": [{"created": f"2024-03-05 03:0{n}"} for n in range(4)],
        "exports": [{"created": "2024-03-05 10:00", "activity": "ExportReport"}] * 4,
        "volume": [{"created": f"2024-03-05 10:{n}"} for n in range(10, 50)],
        "no_grant": [
            {"created": f"2024-03-05 10:0{n}", "object_id": "secret"} for n in range(4)
        ],
        "new_reports": [
            {"created": "2024-03-05 10:00", "object_id": f"new{n}"} for n in range(4)
        ],
    }
    baseline = [
        {"created": f"2024-02-{day} 10:0{n}"} for day in range(10, 29) for n in range(4)
    ]
    events = [
        activity_event(f"{name}{i}", user_id=name, **event)
        for name in [*anomalies, "steady", None]
        for i, event in enumerate(baseline + anomalies.get(name, []))
    ]
    shared_workspace = {
        "id": "w1",
        "users": [user(name) for name in anomalies],
        "reports": [{"id": "r1"}],
    }
    scans = snapshot(
        "acme", DAY_1, shared_workspace, {"id": "w2", "reports": [{"id": "secret"}]}
    )
    inputs = make_inputs(activity_events=events, workspace_scans=scans)
    ranked_df = models.unusual_user_days(spark, inputs.folder)
    assert multiset(ranked_df, "day_rank") == multiset(
        range(1, 19 * (len(anomalies) + 1) + len(anomalies) + 1)
    )
    top_df = ranked_df.where(f"day_rank <= {len(anomalies)}")
    assert multiset(top_df, "user_id", "main_reason", "activity_date") == multiset(
        (name, name, date(2024, 3, 5)) for name in anomalies
    )


def test_late_events_update_viewer_sketch_for_event_date(spark, lake):
    first_event = activity_event("e1", "2024-03-01 10:00")
    late_events = [
        activity_event(key, "2024-03-01 11:00", "2024-03-09", user_id=key)
        for key in ("e1", "e2")
    ]
    for rows in ([first_event], late_events, late_events):
        store_viewer_sketches(lake, table(spark, "activity_events", rows))
    monthly_df = monthly_viewers(viewer_sketch_table(lake).read())
    assert multiset(monthly_df, "view_count", "viewer_estimate") == {(2, 2): 2}

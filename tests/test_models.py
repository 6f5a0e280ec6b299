"""Tests that evaluate models on held-out years or on synthetic stays with known effects."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.builders import Tables
from tests.support import rows, query_pandas, table
from wardmetrics.definitions import get_sql_definition
from wardmetrics.models.demand import bed_demand_forecast, forecast_next_year
from wardmetrics.models.facility_effects import (
    facility_effects,
    readmission_facility_effects,
)
from wardmetrics.models.mortality import mortality_weights_model
from wardmetrics.models.readmission import readmission_risk_model
from wardmetrics.models.same_day_effect import matched_risk_difference
from wardmetrics.models.stays import same_day_propensity_model, stay_length_model
from wardmetrics.models.training import ModelSpec, train_and_score
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.storage.outputs import OutputFolder

EXCLUDE_DUPLICATE_FACILITIES_SQL = "facility_id NOT IN (SELECT code FROM code_lists)"


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def area_under_curve(labels, scores):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def test_readmission_risk_outperforms_mean_and_age_baselines(
    spark, sample_dir, tmp_path
):
    pairs = query_pandas(sample_dir, get_sql_definition("readmission_pairs"))
    pairs = pairs.merge(query_pandas(sample_dir, "FROM stays"))
    scored = readmission_risk_model(spark, sample_dir, tmp_path).toPandas()
    holdout = scored.merge(pairs)
    assert len(scored) == len(holdout) == (pairs.study_year > 2020).sum()

    loss = log_loss(holdout.readmitted, holdout.risk)
    baseline_loss = log_loss(
        holdout.readmitted, pairs[pairs.study_year <= 2020].readmitted.mean()
    )
    assert loss < baseline_loss
    age_auc = area_under_curve(holdout.readmitted, holdout.age)
    assert area_under_curve(holdout.readmitted, holdout.risk) > age_auc
    evaluation_df = spark.read.parquet(f"{tmp_path}/readmission_risk_evaluation")
    assert rows(evaluation_df, "loss", "baseline_loss") == [
        (approx(loss), approx(baseline_loss))
    ]


def test_same_day_propensity_outperforms_ghm_root_rate(spark, sample_dir):
    stays = query_pandas(sample_dir, get_sql_definition("surgical_stays"))
    train = stays[stays.file_year <= 2022]
    labels_by_root = train.groupby(train.ghm.str[:5]).same_day
    rate_by_root = (labels_by_root.sum() + 1) / (labels_by_root.size() + 2)
    holdout = same_day_propensity_model(spark, sample_dir).toPandas().merge(stays)
    assert len(holdout) == len(stays) - len(train)
    baseline = holdout.ghm.str[:5].map(rate_by_root).fillna(0.5)
    assert log_loss(holdout.same_day, holdout.probability) < log_loss(
        holdout.same_day, baseline
    )


def test_stay_length_outperforms_ghm_root_mean(spark, sample_dir):
    stays = query_pandas(
        sample_dir,
        "SELECT *, left(ghm, 5) AS root, ln(1 + los_days) AS length "
        f"FROM stays WHERE los_days >= 0 AND {EXCLUDE_DUPLICATE_FACILITIES_SQL}",
    )
    train = stays[stays.file_year <= 2022]
    holdout = stay_length_model(spark, sample_dir).toPandas().merge(stays)
    assert len(holdout) == len(stays) - len(train)
    assert holdout.predicted_days.between(0, 1000).all()
    baseline = holdout.root.map(train.groupby("root").length.mean()).fillna(
        train.length.mean()
    )
    error = np.log1p(holdout.predicted_days) - holdout.length
    assert (error**2).mean() < ((baseline - holdout.length) ** 2).mean()


@pytest.mark.parametrize(
    "learn_until", [0, 1], ids=["nothing to learn from", "one label only"]
)
def test_null_and_unseen_values_get_a_probability(spark, learn_until):
    examples = [(1, False, "a", 1.0)] * 5 + [
        (2, True, None, None),
        (2, False, "unseen", 3.0),
    ]
    examples = table(
        spark, examples, "year int, event boolean, kind string, size double"
    )
    spec = ModelSpec(col("event"), True, {"kind": col("kind")}, {"size": col("size")})
    is_training = col("year") <= learn_until
    scores_df = train_and_score(
        spec, examples, is_training, ["year"], OutputFolder(spark), "test"
    )
    assert [0 < score < 1 for year, score in rows(scores_df) if year == 2] == [
        True,
        True,
    ]


def test_mortality_weights_match_newtons_method(spark, sample_dir):
    query = f"FROM stays WHERE age IS NOT NULL AND exit_mode IS NOT NULL AND {EXCLUDE_DUPLICATE_FACILITIES_SQL}"
    stays = query_pandas(sample_dir, query).set_index(STAY_KEY)
    categories = query_pandas(sample_dir, get_sql_definition("stay_categories"))
    flags = categories.pivot(index=STAY_KEY, columns="category", values="weight")
    flags = flags.reindex(index=stays.index, columns=range(1, 18)).notna()
    features = np.column_stack([np.ones(len(stays)), (stays.age - 60) / 10, flags])

    weights = np.zeros(19)
    penalty = np.diag([0] + [1] * 18)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - (stays.exit_mode == "9")) + penalty @ weights
        weights -= np.linalg.solve(
            features.T * probs * (1 - probs) @ features + penalty, gradient
        )

    report = mortality_weights_model(spark, sample_dir).toPandas()
    assert list(report.term) == [
        "intercept",
        "age",
        *(f"cat_{n}" for n in range(1, 18)),
    ]
    assert list(report.stay_count) == [len(stays), len(stays), *flags.sum()]
    assert list(report.odds_ratio) == approx(np.exp(weights), rel=1e-9)


def test_mortality_weights_are_null_without_deaths(spark, tmp_path):
    tables = Tables()
    tables.stay("p", "2020-01-01", "2020-01-02", diagnoses=["I21"])
    report = rows(mortality_weights_model(spark, tables.write(tmp_path)))
    assert len(report) == 19 and {ratio for *_, ratio in report} == {None}
    assert [term for term, count, _ in report if count] == ["age", "cat_1", "intercept"]


def test_forecast_outperforms_seasonal_naive_and_is_comparable_to_mean_baseline(
    spark, sample_dir
):
    days = query_pandas(
        sample_dir,
        "SELECT facility_id, "
        "unnest(generate_series(admit_date, discharge_date, INTERVAL 1 DAY)) AS d "
        f"FROM stay_links WHERE admit_date <= discharge_date AND {EXCLUDE_DUPLICATE_FACILITIES_SQL}",
    )
    census = pd.crosstab(days.d, days.facility_id).asfreq("D", fill_value=0)
    census = census.loc[:, census["2018":"2022"].sum() > 0]
    actual = census.loc["2023"].to_numpy()

    result = bed_demand_forecast(spark, sample_dir).toPandas()
    result = result.pivot(index="census_date", columns="facility_id")
    assert list(result.actual.columns) == list(census.columns)
    assert (result.actual.to_numpy() == actual).all()
    mse = ((result.forecast.to_numpy() - actual) ** 2).mean()
    assert mse < ((census.shift(371).loc["2023"].to_numpy() - actual) ** 2).mean()
    assert (
        mse <= 1.05 * ((census["2018":"2022"].mean().to_numpy() - actual) ** 2).mean()
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    def get_census(day):
        return 999 if day.year == 2023 else 10 if day.weekday() >= 5 else 45

    days = [
        ("f", day.date(), get_census(day))
        for day in pd.date_range("2020-01-01", "2023-12-31")
    ]
    census_df = table(spark, days, "facility_id string, census_date date, present long")
    for day, forecast in rows(
        forecast_next_year(census_df, 2022), "census_date", "forecast"
    ):
        assert forecast == approx(10 if day.weekday() >= 5 else 45, rel=0.05)


def test_facility_effects_find_outliers_and_shrink_small_facilities(spark):
    def make_stays(facility_id, stay_count, risk, readmissions):
        return [
            (facility_id, float(number < readmissions), risk)
            for number in range(stay_count)
        ]

    stays = [
        row for n in range(12) for row in make_stays(f"usual {n}", 1000, 0.1, 95 + n)
    ]
    stays += make_stays("poor", 1000, 0.1, 200) + make_stays("good", 1000, 0.1, 40)
    stays += make_stays("sick patients", 1000, 0.3, 300) + make_stays("tiny", 4, 0.1, 2)
    scored_df = table(
        spark, stays, "facility_id string, label double, predicted double"
    )
    result = facility_effects(scored_df).toPandas().set_index("facility_id")

    outliers = result.verdict[result.verdict != "as_expected"]
    assert outliers.to_dict() == {"poor": "higher", "good": "lower"}
    assert (
        0
        < result.effect["tiny"]
        < result.effect["poor"]
        < np.log((200 / 800) / (100 / 900))
    )
    assert result.standardised_rate["sick patients"] == approx(
        result.observed.sum() / len(stays)
    )
    assert result.standardised_rate.between(
        result.rate_low, result.rate_high, "neither"
    ).all()


@pytest.mark.parametrize("spread", [0.0, 0.05, 0.4])
def test_facility_intervals_cover_simulated_effects(spark, spread):
    rng = np.random.default_rng(3)
    true_effects = rng.normal(0, spread, 150)
    outcomes = rng.random((150, 60)) < 1 / (1 + 4 * np.exp(-true_effects[:, None]))
    stays = [
        (f"{n:03d}", float(label), 0.2) for (n, _), label in np.ndenumerate(outcomes)
    ]
    scored_df = table(
        spark, stays, "facility_id string, label double, predicted double"
    )
    result = facility_effects(scored_df).toPandas().sort_values("facility_id")
    assert (result.rate_low < result.rate_high).all()
    assert (
        abs(result.effect - true_effects) <= 1.96 * result.standard_error
    ).mean() >= 0.9


def test_facility_effects_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("wardmetrics.models.facility_effects._MAX_NEWTON_STEPS", 1)
    df = table(
        spark, [("a", 1.0, 0.1)], "facility_id string, label double, predicted double"
    )
    with pytest.raises(Exception, match="No convergence for facility a"):
        facility_effects(df).collect()


def test_facility_effects_account_for_every_index_stay(spark, sample_dir):
    pairs = query_pandas(sample_dir, get_sql_definition("readmission_pairs")).groupby(
        "facility_id"
    )
    result = readmission_facility_effects(spark, sample_dir).toPandas()
    result = result.set_index("facility_id")
    assert result.index_stays.to_dict() == pairs.size().to_dict()
    assert result.observed.to_dict() == pairs.readmitted.sum().to_dict()
    assert result.expected.sum() == approx(result.observed.sum(), rel=0.02)


def test_matching_removes_case_mix_confounding(spark):
    def make_stays(band, same_day, stay_count, readmissions):
        return [
            ("08", band, same_day, number < readmissions)
            for number in range(stay_count)
        ]

    stays = make_stays("fit", True, 900, 45) + make_stays("fit", False, 100, 5)
    stays += make_stays("frail", True, 100, 30) + make_stays("frail", False, 900, 270)
    stays += make_stays(None, False, 50, 50)
    stays = table(
        spark, stays, "major string, band string, same_day boolean, readmitted boolean"
    )
    result_df = matched_risk_difference(stays, ["major", "band"], "major")
    overall = result_df.where("major = 'all'").first()
    assert overall.matched_stays == 2000
    assert overall.crude_difference < -0.2
    assert (overall.risk_difference, overall.risk_ratio) == (approx(0), approx(1))
    variance = (0.05 * 0.95 + 0.3 * 0.7) * (1 / 900 + 1 / 100) / 4
    assert overall.difference_high == approx(1.96 * variance**0.5, rel=0.01)

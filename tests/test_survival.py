"""Tests for the Cox model against per-person NumPy gradient and concordance calculations."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.builders import Tables, day
from tests.support import rows, query_pandas, table
from wardmetrics.definitions import get_sql_definition
from wardmetrics.models.hazards import concordance, fit_cox_model, build_survival_cells
from wardmetrics.models.survival import MODELS, comorbidity_survival_validation


def objective_gradient(features, durations, died, coefficients) -> np.ndarray:
    """Return the penalised log-likelihood gradient, zero only at the maximum (by concavity)."""
    gradient = -coefficients
    for i in np.flatnonzero(died):
        at_risk = features[durations >= durations[i]]
        risks = at_risk @ coefficients
        gradient += features[i] - np.average(at_risk, 0, np.exp(risks - risks.max()))
    return gradient


def concordance_index(features, durations, died, coefficients) -> float:
    risks = np.round(features @ coefficients, 10)
    signs = [
        np.sign(risks[i] - risks[durations > durations[i]])
        for i in np.flatnonzero(died)
    ]
    return (np.concatenate(signs).mean() + 1) / 2


@pytest.mark.parametrize("outlier", [0, 5000])
def test_fit_converges_with_ties_early_censoring_and_outlier(spark, outlier):
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [rng.integers(0, 9, 600), rng.integers(0, 2, 600)]
    ).astype(float)
    event_times = rng.exponential(200 / np.exp(features @ [0.4, -0.5])).astype(int)
    durations = np.minimum(event_times, rng.integers(0, 70, 600))
    died = durations == event_times
    features[np.argmin(event_times), 0] += outlier
    data = zip(*features.T.tolist(), durations.tolist(), died.tolist(), strict=True)
    persons_df = table(spark, data, "a double, b double, lived int, died boolean")
    cells = build_survival_cells(persons_df, col("lived"), col("died"), ["a", "b"])

    coefficients = fit_cox_model(cells, ["a", "b"])
    args = (features, durations, died, np.array(list(coefficients.values())))
    assert objective_gradient(*args) == approx(0, abs=1e-6)
    assert concordance(cells, coefficients) == approx(
        concordance_index(*args), abs=1e-12
    )


def test_sample_models_converge_and_match_pairwise_concordance(spark, sample_dir):
    persons = query_pandas(
        sample_dir,
        f"""SELECT (2017 - birth_year) / 10 AS age, coalesce(sex = '2', false)::INT AS sex, score,
                   coalesce(year(died_on) <= 2024, false) AS died,
                   if(died, died_on - DATE '2017-01-01', 9999) AS days
            FROM ({get_sql_definition("scored_population")})""",
    )
    results = comorbidity_survival_validation(spark, sample_dir).toArrow().to_pandas()
    for name, terms in MODELS.items():
        fit = results[results.model == name].set_index("term").loc[list(terms)]
        follow_up = (persons.days.to_numpy(), persons.died.to_numpy())
        args = (
            persons[list(terms)].to_numpy(),
            *follow_up,
            np.log(fit.hazard_ratio.to_numpy()),
        )
        assert objective_gradient(*args) == approx(0, abs=1e-6)
        assert list(fit.concordance) == approx(
            [concordance_index(*args)] * len(terms), abs=1e-12
        )
        assert set(zip(fit.persons, fit.deaths)) == {(len(persons), persons.died.sum())}


@pytest.mark.parametrize(
    "deaths, outcome",
    [
        ([], (0, 0, None)),
        (["2016-12-31", "2025-01-01", "1600-01-01"], (2, 0, None)),
        (["2017-01-01", "2017-01-01"], (2, 2, None)),
        (["2024-12-31", "2025-01-01"], (2, 1, 0.5)),
    ],
)
def test_follow_up_boundaries_and_comparable_pairs(spark, tmp_path, deaths, outcome):
    tables = Tables()
    for i, death_date in enumerate(deaths):
        tables.person(f"p{i}", birth_year=1940, death_date=day(death_date))
    actual = rows(comorbidity_survival_validation(spark, tables.write(tmp_path)))
    assert [row[2:] for row in actual] == [(1.0, *outcome)] * 5

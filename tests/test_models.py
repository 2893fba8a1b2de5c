"""Tests for feature engineering, preprocessing and prediction on small data with known results."""

import random
from dataclasses import replace
from math import asinh, atan, inf, isfinite, log, nan, sqrt

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor

from sideline import (
    RISK_BANDS,
    Bands,
    InjuryPredictor,
    RiskIndex,
    TermTable,
    TrainedPredictor,
    load_model,
    save_model,
)
from sideline.injuries import ALL_INPUTS, CORE_INPUTS
from sideline.ml.auto import fit_auto_regressor
from sideline.ml.cleaner import FittedCleaner
from sideline.ml.features import FeatureEngineer
from sideline.ml.importance import add_permuted_columns
from sideline.ml.linear import BandLogisticRegression, DaysRidgeRegression
from sideline.ml.models import BandClassificationModel, RegressionPipelineModel
from sideline.ml.preprocessing import FittedPreprocessor, Preprocessor
from sideline.ml.selection import tune_penalty
from sideline.ml.stages import LeakageError, NotTrainedError
from tests.support import assert_rows, get_physical_plan

RAW_SCHEMA = "`Player Age` string, `Player Position` string, Injury string, Days string"
CASE_SCHEMA = "player_age bigint, player_position string, injury string"
TYPICAL_DAYS_BY_INJURY = {"Knock": 3, "Sprain": 15, "Tear": 50, "Rupture": 200}


@pytest.fixture(scope="module")
def reports(spark):
    rng = random.Random(4)
    rows = []
    for injury, days in TYPICAL_DAYS_BY_INJURY.items():
        for noise in [-1, 0, 0, 1] * 10:
            age = rng.randint(18, 35)
            position = rng.choice(["Keeper", "Striker", None])
            rows.append((f"{age} years", position, injury, f"{days + noise} days"))
    return spark.createDataFrame(
        [*rows, ("1999", "", "Knock", "Unknown")], RAW_SCHEMA
    ).coalesce(2)


@pytest.fixture(scope="module")
def index(spark):
    factors = [("injury=Tear", 2.0), ("player_position=Keeper", 0.5)]
    return RiskIndex(
        TermTable(spark.createDataFrame(factors, "term string, factor double"))
    )


@pytest.fixture(scope="module")
def predictor(reports, index):
    return InjuryPredictor(risk_index=index).fit(reports)


def test_predictor_combines_stage_outputs(table, index):
    empty_prep = FittedPreprocessor({}, {})
    probs = {"Low": 0.7, "Medium": 0.2, "High": 0.06, "Critical": 0.04}
    model = TrainedPredictor(
        FittedCleaner(["player_age"]),
        index,
        FeatureEngineer(CORE_INPUTS),
        RegressionPipelineModel(
            empty_prep, [[asinh(10)]], "predicted_days", log_scale=True
        ),
        BandClassificationModel(
            empty_prep, [[log(p)] for p in probs.values()], [0, 1, 2, 3], RISK_BANDS
        ),
    )
    result = model.transform(
        table(CASE_SCHEMA, (25, "Playmaker", "Calf strain"))
    ).first()
    assert result.predicted_days == pytest.approx(10.0)
    assert result.risk_category == "Low"
    assert result.risk_probabilities == pytest.approx(probs)
    assert result.composite_risk_index == 2.5


def test_injury_name_variants_get_same_days_and_band(table, predictor):
    cases_df = table(
        CASE_SCHEMA,
        *[
            (27, "Striker", f"{injury.upper()} (left) ")
            for injury in TYPICAL_DAYS_BY_INJURY
        ],
    )
    rows = predictor.transform(cases_df).collect()
    assert [row.predicted_days for row in rows] == pytest.approx(
        list(TYPICAL_DAYS_BY_INJURY.values()), rel=0.1
    )
    assert [row.risk_category for row in rows] == list(RISK_BANDS.labels)


def test_scoring_handles_nulls_unseen_categories_and_missing_columns(table, predictor):
    edge_cases_df = table(
        CASE_SCHEMA, (None, None, None), (1999, "Libero", "Unheard of")
    )
    for cases_df in (edge_cases_df, edge_cases_df.select("injury")):
        rows = predictor.transform(cases_df).collect()
        assert len(rows) == 2 and all(isfinite(row.predicted_days) for row in rows)
        assert all(
            sum(row.risk_probabilities.values()) == pytest.approx(1) for row in rows
        )


def test_scoring_plan_has_no_shuffle_or_udf(table, predictor):
    plan = get_physical_plan(
        predictor.transform(table(CASE_SCHEMA, (20, "Keeper", "Tear")))
    )
    assert "Exchange hashpartitioning" not in plan and "UDF" not in plan


def test_custom_estimators_and_bands_survive_save_and_load(
    spark, table, reports, tmp_path
):
    trainer = InjuryPredictor(
        ["Injury"],
        bands=Bands(("Short", "Long", "Never"), (30, 9000)),
        regressor=DecisionTreeRegressor(),
        classifier=DecisionTreeClassifier(),
    )
    save_model(spark, trainer.fit(reports), str(tmp_path))
    rows = (
        load_model(spark, str(tmp_path))
        .transform(table("injury string", ("Sprain",), ("Tear",)))
        .collect()
    )
    assert [row.predicted_days for row in rows] == pytest.approx([15, 50], rel=0.05)
    assert rows[1].risk_probabilities == {"Short": 0.0, "Long": 1.0, "Never": 0.0}


@pytest.mark.parametrize("injuries", [["Tear"], ["Knock", "Tear"]])
@pytest.mark.parametrize(
    "trainer",
    [
        BandLogisticRegression,
        InjuryPredictor,
        lambda: InjuryPredictor(classifier=LogisticRegression(maxIter=5)),
    ],
)
def test_bands_absent_from_training_get_zero_probability(
    table, reports, trainer, injuries
):
    model = trainer().fit(reports.where(reports.Injury.isin(injuries)))
    result = model.transform(table(CASE_SCHEMA, (25, "Keeper", "Tear"))).first()
    assert result.risk_category == "High"
    assert (
        result.risk_probabilities["Medium"]
        == result.risk_probabilities["Critical"]
        == 0
    )
    assert sum(result.risk_probabilities.values()) == pytest.approx(1)


def test_fit_requires_at_least_one_labeled_row(table):
    one_row_df = table(RAW_SCHEMA, (None, None, None, "12 days"))
    for trainer in (InjuryPredictor(), DaysRidgeRegression()):
        assert trainer.fit(one_row_df).transform(
            one_row_df
        ).first().predicted_days == pytest.approx(12)
        with pytest.raises(ValueError, match="no training rows"):
            trainer.fit(table(RAW_SCHEMA, ("20", "Keeper", "Knock", "Unknown")))


def test_days_range_clips_target_outliers(table, reports):
    outliers_df = table(
        RAW_SCHEMA, ("25", None, "Tear", "-5551234567"), ("25", None, "Tear", "9" * 30)
    )
    model = InjuryPredictor(bands=None, days_range=(0, 1000)).fit(
        reports.union(outliers_df)
    )
    assert model.n_days_moved == 2
    result = model.transform(table(CASE_SCHEMA, (25, "Keeper", "Tear"))).first()
    assert result.predicted_days == pytest.approx(50, rel=0.1)


def test_predicts_days_and_bands_for_rare_graded_and_long_term_injuries(spark, table):
    specs = {"Rupture": (40, 239), "Cramp": (40, 2), "Hip replacement": (40, 2000)}
    specs |= {
        f"Sprain (grade {grade})": (200, days)
        for grade, days in enumerate([5, 40, 120], 1)
    }
    rows = [
        (injury, float(days)) for injury, (n, days) in specs.items() for _ in range(n)
    ]
    common_df = spark.range(500_000).selectExpr(
        "'Strain ' || id % 9 AS injury", "9 + id % 17 AS days"
    )
    train_df = table("injury string, days double", *rows).union(common_df)
    model = InjuryPredictor(["injury"]).fit(train_df)
    results = model.transform(table("injury string", *zip(specs))).collect()
    expected_days = [days for _, days in specs.values()]
    assert [row.predicted_days for row in results] == pytest.approx(
        expected_days, rel=0.03
    )
    expected_bands = ["Critical", "Low", "Critical", "Low", "High", "Critical"]
    assert [row.risk_category for row in results] == expected_bands


def test_detects_critical_band_under_extreme_class_imbalance(spark):
    df = spark.range(300_040).selectExpr(
        "if(id < 40, 'Rupture', 'Strain ' || id % 9) AS injury",
        "if(id < 40, 200 + 2 * id, 2 + id % 9 * 4 + id % 5) AS days",
    )
    scored_df = InjuryPredictor(["injury"]).fit(df).transform(df)
    critical_df = scored_df.where("risk_category = 'Critical'")
    assert_rows(critical_df.groupBy("injury").count(), [("Rupture", 40)])


def test_linear_models_converge_with_high_cardinality_feature(spark):
    df = spark.range(0, 10_000, 1, 2).selectExpr(
        "'i' || id % 2500 injury", "id % 2 * 20 days"
    )
    # By symmetry, each category has a coefficient of w or -w, shrunk only by regularization.
    scored_df = DaysRidgeRegression(["injury"]).fit(df).transform(df.where("days > 0"))
    assert scored_df.first().predicted_days == pytest.approx(
        10 + 10 * 4 / (4 + 10), abs=1e-5
    )
    model = BandLogisticRegression(["injury"], penalty=1e-4).fit(df)
    p_low = model.transform(df.where("days = 0")).first().risk_probabilities["Low"]
    assert log(p_low / (1 - p_low)) == pytest.approx(4 * (1 - p_low), abs=1e-3)


def test_outcome_columns_as_inputs_raise_leakage_error(index):
    for stage in (
        InjuryPredictor,
        DaysRidgeRegression,
        BandLogisticRegression,
        FeatureEngineer,
    ):
        for outcome_column in (" Days", "games_missed"):
            with pytest.raises(LeakageError):
                stage(["injury", outcome_column])
    with pytest.raises(LeakageError):
        replace(index, divisors={"days": 1.0})


def test_untrained_predictor_cannot_transform_or_be_saved(spark, reports, tmp_path):
    with pytest.raises(NotTrainedError):
        InjuryPredictor().transform(reports)
    with pytest.raises(NotTrainedError):
        save_model(spark, InjuryPredictor(), str(tmp_path))


def test_loading_missing_or_partially_saved_model_raises(
    spark, predictor, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        load_model(spark, str(tmp_path / "model"))

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr("sideline.ml.terms._Writer.saveImpl", raise_interrupted)
    with pytest.raises(InterruptedError):
        save_model(spark, predictor, str(tmp_path / "model"))
    with pytest.raises(FileNotFoundError, match="never finished"):
        load_model(spark, str(tmp_path / "model"))
    (partial_model_path,) = tmp_path.glob("model/*/model")
    with pytest.raises(FileNotFoundError, match="half-written"):
        TrainedPredictor.load(str(partial_model_path))


def test_risk_index_multiplies_factors_on_exact_match(table, index):
    rows = [
        (30, "Keeper", "Tear"),
        (30, None, "Tear"),
        (30, "keeper", "Tear "),
        (None, "Keeper", "Tear"),
    ]
    assert_rows(
        index.transform(table(CASE_SCHEMA, *rows)),
        [(*row, value) for row, value in zip(rows, [3.0, 6.0, 3.0, None], strict=True)],
    )


def test_term_table_rejects_duplicate_terms(table):
    with pytest.raises(ValueError, match="listed again"):
        TermTable(
            table(
                "term string, factor double", ("injury=Tear", 1.0), ("injury=Tear", 2.0)
            )
        )


def test_feature_engineer_converts_units_and_preserves_values(table):
    engineer = FeatureEngineer(ALL_INPUTS)
    raw_df = table(
        "player_age string, player_position string, injury string, "
        "weight string, height string, minutes_played double",
        ("37 years", " LEFT  wing", "Knee bruise (again)", "80", "2 m", 90.0),
        ("13", "", "Sprain (grade 2) ", "125 lbs", "1,81 m", None),
        (None, None, None, "none", "5'11\"", nan),
    )
    expected = {
        "age_years": [37, 13, None],
        "weight_kg": [80, 56.69904625, None],
        "height_cm": [200, 181, 180.34],
        "recent_minutes": [90, None, None],
        "career_stage": [atan(1), atan(-1.4), None],
        "body_mass_index": [20, 56.69904625 / 1.81**2, None],
        "position_name": ["left wing", None, None],
        "injury_name": ["knee bruise", "sprain", None],
        "is_recurrence": [1, 0, None],
        "veteran_load": [atan(1), None, None],
        "player_position": [" LEFT  wing", "", None],
        "injury": ["Knee bruise (again)", "Sprain (grade 2) ", None],
    }
    actual = engineer.transform(raw_df).select(*engineer.outputs).toArrow().to_pydict()
    assert actual == {name: pytest.approx(values) for name, values in expected.items()}


def test_calendar_features_start_in_july_and_handle_invalid_dates(table):
    engineer = FeatureEngineer(["match_day", "injured_on"])
    rows = [("SUNDAY ", "2024-07-01"), ("Friday", "2025-06-30"), (None, "soon")]
    features_df = engineer.transform(
        table("match_day string, injured_on string", *rows)
    )
    assert_rows(
        features_df.select(*engineer.outputs), [(1.0, 0), (0.0, 11), (None, None)]
    )


@pytest.mark.parametrize("few_labels", [5_000, 2])
def test_preprocessing_with_small_and_large_vocabularies(
    table, monkeypatch, many_slices, few_labels
):
    monkeypatch.setattr("sideline.ml.preprocessing.FEW_LABELS", few_labels)
    schema = "`a.b` double, same double, void double, label string, blank string"
    train_df = table(
        schema,
        (1e9 + 1, 0.1, None, "😀", None),
        (1e9 + 3, 0.1, nan, "ｚ", None),
        (None, 0.1, None, "B", None),
        (inf, 0.1, None, None, None),
    )
    fitted = Preprocessor(train_df.columns).fit(train_df)
    test_df = table(
        schema, (1e9 + 4, 5.0, 5.0, "😀", "x"), (None, None, None, "b", None)
    )
    vectors = [
        row.features.toArray().tolist() for row in fitted.transform(test_df).collect()
    ]
    assert_rows(
        vectors,
        [(2 / sqrt(2 / 3), 0.0, 0.0, 0.0, 0.0, 1.0), (0.0,) * 6],
        tolerance=1e-6,
    )


def test_weighted_rows_give_same_scales_as_repeated_rows(table):
    weighted_df = table("x double, n int", (1.0, 3), (4.0, 1), (None, 2))
    repeated_df = weighted_df.selectExpr("explode(array_repeat(x, n)) AS x")
    fitted = Preprocessor(["x"], weight="n").fit(weighted_df)
    assert fitted.scales["x"] == pytest.approx(
        Preprocessor(["x"]).fit(repeated_df).scales["x"]
    )


def test_tuning_with_single_fold_reports_null_validation_error(reports):
    tuning = tune_penalty(
        reports.selectExpr("*", "1 AS player_id"), penalties=[0.1, 0.5]
    )
    assert_rows(
        tuning.scores.drop("fold"), [(0.1, 160, None, False), (0.5, 160, None, True)]
    )


def test_add_permuted_columns_permutes_rows_without_fixed_points(spark, monkeypatch):
    monkeypatch.setattr("sideline.ml.importance.ROWS_PER_RING", 100)
    pairs = (
        add_permuted_columns(spark.range(2_000), ["id"], "id")
        .selectExpr("id", "donor.id AS taken")
        .toPandas()
    )
    assert sorted(pairs["taken"]) == list(range(2_000))
    assert (pairs["id"] != pairs["taken"]).all() and abs(
        pairs["id"].corr(pairs["taken"])
    ) < 0.1


def test_auto_regressor_reports_excluded_columns_and_selects_best_model(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "if(id = 7, double('inf'), id % 10) AS level",
        "id % 3 = 0 AS flag",
        "array_repeat('a', int(id % 4)) AS tags",
        "date_add(date '2024-01-01', int(id % 9)) AS seen",
        "3 AS same",
        "double('nan') AS void",
        "md5(string(id)) AS remark",
        "struct(id) AS nested",
        "if(id = 8, NULL, if(id % 10 BETWEEN 3 AND 6, 50, 10)) AS hours",
    )
    result = fit_auto_regressor(df, "hours", ["id"])
    reasons = {
        row.column_name: row.reason for row in result.columns.collect() if not row.used
    }
    assert reasons == {
        "id": "id",
        "hours": "target",
        "same": "constant",
        "void": "all_missing",
        "remark": "free_text",
        "nested": "unsupported_type",
    }
    assert_rows(
        result.candidates.select("model", "winner"), [("ridge", False), ("tree", True)]
    )
    n_rows, mae = (
        result.model.transform(df)
        .selectExpr("count(predicted)", "avg(abs(predicted - hours))")
        .first()
    )
    assert n_rows == 600 and mae < 1


def test_auto_regressor_predicts_mean_without_usable_features(table):
    df = table("id int, same int, hours double", (1, 3, 10.0), (2, 3, 20.0))
    predictions_df = fit_auto_regressor(df, "hours", ["id"]).model.transform(df)
    assert_rows(predictions_df.select("predicted"), [(15.0,), (15.0,)])


def test_auto_regressor_fits_800_categories_and_flags_only_used_columns(spark):
    df = spark.range(16_000, numPartitions=2).selectExpr(
        "id",
        "'kind ' || id % 800 AS kind",
        "id * 1e300 AS huge",
        "id % 800 % 101 AS hours",
    )
    result = fit_auto_regressor(df, "hours", ["id"])
    assert_rows(result.columns.where("used").select("column_name"), [("kind",)])
    assert (
        result.model.transform(df).selectExpr("avg(abs(predicted - hours))").first()[0]
        < 0.1
    )

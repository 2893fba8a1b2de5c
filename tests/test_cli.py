"""End-to-end CLI tests, from CSV input to scores."""

import pytest

from sideline import VersionedFolder
from sideline.cli import main
from tests.support import assert_rows


@pytest.fixture
def dataset(tmp_path):
    injuries = ["Knock,3 days", "Tear,50 days"]
    lines = [
        f"{n},{n % 9},{18 + n % 15} years,Keeper,A,2024/25,{injuries[n % 2]}"
        for n in range(60)
    ]
    path = tmp_path / "season - 1.csv"
    path.write_text(
        "\n".join(
            [
                "Record ID,Player ID,Player Age,Player Position,League,Season,Injury,Days",
                *lines,
            ]
        )
    )
    return str(path)


def get_published_version(spark, output_dir):
    return VersionedFolder(spark, str(output_dir)).current()


def test_clean_reads_arguments_from_file(spark, dataset, tmp_path):
    (tmp_path / "settings").write_text(
        f"{dataset}\n{tmp_path / 'clean'}\n--units\nday\n--require\nDays\n"
    )
    main(["clean", f"@{tmp_path / 'settings'}"])
    dtypes = dict(
        get_published_version(spark, tmp_path / "clean").table("records").dtypes
    )
    assert (dtypes["days"], dtypes["player_age"]) == ("double", "string")


def test_watch_once_ingests_available_files(spark, dataset, tmp_path, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("watched")
    main(["watch", str(tmp_path), str(output_dir), "--once"])
    assert get_published_version(spark, output_dir).table("records").count() == 60


def test_explore_and_dashboard_publish_their_sections(spark, dataset, tmp_path):
    main(
        [
            "explore",
            dataset,
            str(tmp_path / "report"),
            "--ids",
            "Record ID",
            "Player ID",
        ]
    )
    report = get_published_version(spark, tmp_path / "report")
    assert report.table("preview").count() == 5
    assert_rows(
        report.table("distributions").select("column_name").distinct(),
        [("days",), ("player_age",)],
    )
    main(["clean", dataset, str(tmp_path / "clean")])
    main(["dashboard", str(tmp_path / "clean"), str(tmp_path / "dashboard")])
    assert (
        len(get_published_version(spark, tmp_path / "dashboard").notes["documents"])
        == 5
    )


def test_train_retrain_and_score(spark, dataset, tmp_path):
    model_dir = str(tmp_path / "model")
    cases_path = tmp_path / "cases.csv"
    cases_path.write_text("Player Age,Injury\n30,Tear\n")
    main(["train", dataset, model_dir])
    main(["retrain", dataset, model_dir])
    main(["score", str(cases_path), model_dir, str(tmp_path / "scores")])
    result = get_published_version(spark, tmp_path / "scores").table("scores").first()
    assert round(result.predicted_days) == 50
    assert (result.risk_category, result.composite_risk_index) == ("High", 3.0)


def test_lists_and_runs_named_queries(spark, tiny_data_dir, tmp_path, capsys):
    main(["queries"])
    assert "kpi_summary" in capsys.readouterr().out
    main(["query", "table_shape", tiny_data_dir, "--output", str(tmp_path)])
    assert (
        get_published_version(spark, tmp_path).table("table_shape").first().column_count
        == 20
    )


def test_missing_dataset_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="No such file"):
        main(["clean", str(tmp_path / "absent"), str(tmp_path / "clean")])

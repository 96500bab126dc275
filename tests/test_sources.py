"""Test the supported input formats, error messages and atomic publishing."""

from types import SimpleNamespace

import pytest

from tests import fleets
from tests.compare import assert_same_rows
from tests.work import collect_stage_metrics
from wearwatch.errors import InvalidInputError, MissingInputError, SetupError
from wearwatch.plans import dashboard, splits, trials
from wearwatch.runtime import get_checkpoint_dir
from wearwatch.sources.model_store import load_all_models
from wearwatch.sources.releases import get_current_release, publish
from wearwatch.sources.text import (
    read_histories,
    read_numbered_lines,
    read_text_readings,
)


@pytest.fixture
def text_folder(awkward_fleet, tmp_path) -> str:
    """Write each edge-case telemetry line to the file given by its `file_name` and return the directory."""
    directory = tmp_path / "drops"
    directory.mkdir()
    for line in fleets.read_rows(awkward_fleet, "telemetry_lines"):
        with open(directory / line["file_name"], "ab") as file:
            file.write(line["line_text"].encode() + b"\n")
    return str(directory)


def test_lines_are_numbered_across_file_splits(
    spark, awkward_fleet, text_folder, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1500)
    lines = [
        tuple(line.values())[1:]
        for line in fleets.read_rows(awkward_fleet, "telemetry_lines")
    ]
    assert sorted(read_numbered_lines(spark, text_folder).collect()) == [
        (n, *line) for n, line in enumerate(lines, 1)
    ]


def test_reads_histories_from_single_text_file(spark, tmp_path):
    rows = [fleets.make_reading(1, cycle) for cycle in range(1, 4)]
    (tmp_path / "lives.txt").write_text(
        "".join(f"{fleets.format_telemetry_line(row)}  \r\n" for row in rows)
    )
    assert_same_rows(
        read_histories(spark, str(tmp_path / "lives.txt")),
        fleets.to_arrow_table("telemetry", rows),
    )


def test_resolves_columns_by_name_and_validates_schema(spark, small_fleet, tmp_path):
    telemetry_df = read_histories(spark, small_fleet).limit(5)
    telemetry_df.selectExpr(
        "'spare' AS note", "int(s17) AS s17", "* EXCEPT (s17)"
    ).write.parquet(str(tmp_path / "other"))
    assert_same_rows(read_histories(spark, str(tmp_path / "other")), telemetry_df)
    telemetry_df.selectExpr(
        "* EXCEPT (s9, cycle)", "string(cycle) AS cycle"
    ).write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(
        InvalidInputError,
        match="cycle must be int, not string; s9 must be double but is missing",
    ):
        read_histories(spark, str(tmp_path / "wrong"))


@pytest.mark.parametrize("job", [read_text_readings, dashboard.fleet_dashboard])
def test_missing_input_error_includes_path(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        job(spark, str(tmp_path / "nowhere"))


def test_missing_table_raises_even_when_other_tables_exist(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No telemetry"):
        read_histories(spark, fleets.write_tables(tmp_path, scenarios=[]))


def test_missing_trials_only_warn(spark, tmp_path):
    with pytest.warns(UserWarning, match="No tuning trials"):
        assert trials.tuning_report(spark, str(tmp_path / "trials.csv")).collect() == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_trial_file_without_ids_is_read_as_one_search_in_file_order(
    spark, tmp_path, line_end
):
    lines = [
        "hidden_layers,learning_rate,dropout_rate,val_auc",
        '"(9, 3)",0.1,0.2,',
        '"(6, 2)",0.2,0.4,0.9',
        "x,1,0,0.9",
    ]
    (tmp_path / "search.csv").write_bytes(line_end.join([*lines, ""]).encode())
    (report,) = trials.tuning_report(spark, str(tmp_path / "search.csv")).collect()
    assert (report.trials, report.best_hidden_layers, report.best_dropout_rate) == (
        3,
        "(6, 2)",
        0.4,
    )


def test_same_named_trial_files_in_subdirectories_are_separate_searches_even_with_long_headers(
    spark, tmp_path
):
    for search, score in (("a", 0.7), ("b", 0.8)):
        (tmp_path / search).mkdir()
        (tmp_path / search / "results.csv").write_text(
            f'{"note" * 2000},hidden_layers,val_auc\n,"(9, 3)",{score}\n'
        )
    reports = trials.tuning_report(spark, str(tmp_path)).collect()
    assert [(report.trials, report.best_hidden_layers) for report in reports] == [
        (1, "(9, 3)")
    ] * 2


def write_tables_without_model(
    source: str, output_dir, table: str, model: str | None = None
) -> str:
    tables = {name: fleets.read_rows(source, name) for name in fleets.MODEL_TABLES}
    tables[table] = [row for row in tables[table] if row.get("model") != model]
    return fleets.write_tables(output_dir, **tables)


@pytest.mark.parametrize(
    ("table", "model"),
    [
        ("model_features", None),
        ("tree_nodes", "forest"),
        ("network_weights", "logistic"),
    ],
)
def test_scaler_and_main_models_are_required(
    spark, small_fleet, tmp_path, table, model
):
    with pytest.raises(MissingInputError, match=model or "scaler"):
        load_all_models(
            spark, write_tables_without_model(small_fleet, tmp_path, table, model)
        )


def test_rejects_models_incompatible_with_scaler(spark, small_fleet, tmp_path):
    tables = {name: fleets.read_rows(small_fleet, name) for name in fleets.MODEL_TABLES}
    tables["model_features"] = [
        row for row in tables["model_features"] if row["ordinal"] < 10
    ]
    with pytest.raises(InvalidInputError, match="logistic, tree, forest, boosted, mlp"):
        load_all_models(spark, fleets.write_tables(tmp_path, **tables))


def test_mlp_model_is_optional(spark, small_fleet, tmp_path):
    with pytest.warns(UserWarning, match="mlp"):
        loaded = load_all_models(
            spark,
            write_tables_without_model(small_fleet, tmp_path, "network_weights", "mlp"),
        )
    assert list(loaded.models) == ["logistic", "tree", "forest", "boosted"]


def test_rerun_replaces_output_and_interrupted_run_leaves_it_unchanged(spark, tmp_path):
    for num_rows in (1, 2):
        with publish(spark, str(tmp_path)) as release:
            release.write("numbers", spark.range(num_rows))
    with pytest.raises(KeyboardInterrupt), publish(spark, str(tmp_path)) as release:
        release.write("numbers", spark.range(3))
        raise KeyboardInterrupt
    assert get_current_release(spark, str(tmp_path)).read("numbers").count() == 2


@pytest.mark.parametrize("configured", [None, "hdfs:///shared"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(configured):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    fake_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured}
    )
    if configured:
        assert [get_checkpoint_dir(fake_session)] == checkpoint_dirs == [configured]
    else:
        with pytest.raises(SetupError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(fake_session)


def test_standardization_does_not_materialize_features(spark, small_fleet):
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(splits.standardize_features(spark, small_fleet))
    )
    assert sum(stage.bytes_written for stage in stages) < 16 * results[0].count()
    assert_same_rows(
        results[0].drop("scaled"), splits.stratified_split(spark, small_fleet)
    )

"""End-to-end CLI tests, from input text files to output tables."""

import inspect
from pathlib import Path

import pytest

from lanewise import commands
from lanewise.cli import main
from lanewise.plans import catalogue
from lanewise.plans.definitions import load_sql_definition
from lanewise.plans.ingest import validate_input_files
from lanewise.plans.reports import batch_traffic_report, city_statistics
from lanewise.plans.streams import replayed_file_statistics
from tests.comparing import assert_matches_sql, connect_duckdb

COMMANDS = {
    command.__name__.replace("_", "-"): command
    for command in (*commands.BATCH_COMMANDS, *commands.STREAMING_COMMANDS)
}
SEPARATELY_TESTED_COMMANDS = {
    "legacy-schema",
    "query",
    "rehearse",
    "replay",
    "replay-paced",
    "score-archive",
}


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def paths(sample, tmp_path_factory) -> dict[str, str]:
    """Rebuild the sample's raw text files and return file and table paths by CLI option."""
    raw_dir = tmp_path_factory.mktemp("raw")
    (raw_dir / "readings").mkdir()
    content_expr = "string_agg(line || chr(10), '' ORDER BY line_no)"
    with connect_duckdb(sample) as connection:
        files = connection.sql(
            f"SELECT 'readings/' || file_name, {content_expr} FROM reading_lines GROUP BY 1 "
            f"UNION ALL SELECT 'metadata.csv', {content_expr} FROM segment_lines"
        ).fetchall()
    for name, content in files:
        (raw_dir / name).write_bytes(content.encode())
    return {
        "readings": f"{raw_dir}/readings",
        "metadata": f"{raw_dir}/metadata.csv",
        "archive": f"{sample}/readings.parquet",
        "register": f"{sample}/segments.parquet",
        "edits": f"{sample}/segment_edits.parquet",
        "topic": f"{sample}/reading_messages.parquet",
        "data": sample,
    }


@pytest.fixture
def lanewise(spark, paths):
    """Provide a CLI runner that defaults inputs to the sample data and returns the exit code."""

    def run(command: str, /, **options) -> int:
        param_names = list(inspect.signature(COMMANDS[command]).parameters)
        if COMMANDS[command] in commands.STREAMING_COMMANDS:
            param_names.append("topic")
        resolved_options = {
            name: path for name, path in paths.items() if name in param_names
        } | options
        option_args = (
            f"--{name.replace('_', '-')} {value}".split()
            for name, value in resolved_options.items()
        )
        return main(
            [command, *(arg for option in option_args for arg in option)], spark
        )

    return run


def test_report_from_text_files_matches_sql(spark, lanewise, sample, output, capsys):
    assert lanewise("report", output=output, box="56 57 10 11", show=100) == 0
    assert "box" in capsys.readouterr().out
    report_df = spark.read.parquet(f"{output}/report")
    assert_matches_sql(report_df, load_sql_definition(batch_traffic_report), sample)


def test_strict_validation_exits_with_an_error(spark, lanewise, sample, output, capsys):
    assert lanewise("validate", output=output, strict="") == 1
    assert "fatal lines" in capsys.readouterr().err
    # Ignore line_no: the rebuilt files don't preserve gaps in the sample's line numbers.
    sql = (
        f"SELECT * EXCLUDE (line_no) FROM ({load_sql_definition(validate_input_files)})"
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/rejects").drop("line_no"), sql, sample
    )


def test_streaming_job_consumes_files_replayed_to_topic(
    spark, lanewise, sample, paths, output
):
    assert lanewise("replay", topic=f"{output}/topic") == 0
    assert (
        lanewise("stream-files", topic=f"{output}/topic", output=output, limit=1) == 0
    )
    statistics_df = commands.stream_files(spark, paths["metadata"], output).result()
    assert_matches_sql(
        statistics_df, load_sql_definition(replayed_file_statistics), sample
    )


def test_replay_produces_one_statistics_batch_per_file(spark, lanewise, sample, output):
    assert lanewise("replay", topic=f"{output}/topic") == 0
    assert lanewise("stream-statistics", topic=f"{output}/topic", output=output) == 0
    sql = f"SELECT n FROM ({load_sql_definition(replayed_file_statistics)})"
    assert_matches_sql(spark.read.parquet(f"{output}/count").select("n"), sql, sample)


def test_rehearse_prints_model_and_populates_tables_for_both_jobs(
    spark, lanewise, output, capsys
):
    assert lanewise("rehearse", topic=f"{output}/topic", output=output, pause=20) == 0
    stdout = capsys.readouterr().out
    assert (
        stdout.index("features") < stdout.index("3.55") < stdout.index("batch_second")
    )
    assert "uuid PRIMARY KEY" in Path(output, "statistics/tables.cql").read_text()
    assert spark.read.parquet(f"{output}/statistics/count").count() > 1


def test_legacy_schema_declares_uuid_primary_keys(lanewise, capsys):
    assert lanewise("legacy-schema", keyspace="store.traffic") == 0
    statements = capsys.readouterr().out.splitlines()
    assert len(statements) == 4
    assert (
        'traffic."combined" (id uuid PRIMARY KEY, val1 text, val2 float);'
        in statements[-1]
    )


def test_saved_model_scores_archive_in_separate_run(spark, lanewise, output, capsys):
    assert lanewise("score-archive", model=f"{output}/model", output=output) == 1
    assert lanewise("train", output=f"{output}/model") == 0
    stdout = capsys.readouterr().out
    assert "features" in stdout and "3.55" in stdout
    assert lanewise("score-archive", model=f"{output}/model", output=output) == 0
    max_error_expr = (
        "max(abs(prediction - 3.55 * avg_measured_time - 6.22 * avg_speed))"
    )
    assert (
        spark.read.parquet(f"{output}/predictions")
        .selectExpr(max_error_expr)
        .first()[0]
        < 1e-6
    )


def test_missing_input_path_exits_with_error_message(
    lanewise, output, tmp_path, capsys
):
    assert lanewise("report", readings=tmp_path / "absent", output=output) == 1
    assert "Path does not exist" in capsys.readouterr().err


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in (*COMMANDS, *catalogue()) if f"`{name}`" not in readme
    ] == []


def test_query_saves_result_as_parquet(spark, lanewise, sample, output):
    assert lanewise("query", name="city_statistics", save=output) == 0
    assert_matches_sql(
        spark.read.parquet(output), load_sql_definition(city_statistics), sample
    )


@pytest.mark.parametrize("name", sorted(COMMANDS.keys() - SEPARATELY_TESTED_COMMANDS))
def test_remaining_commands_succeed_and_write_output(
    lanewise, name, tmp_path, side_by_side
):
    def check(name: str) -> None:
        streaming_options = (
            {"watch": 2, "period_minutes": 720} if name.startswith("stream") else {}
        )
        assert lanewise(name, output=tmp_path / name, **streaming_options) == 0
        assert any((tmp_path / name).rglob("*.parquet"))

    side_by_side(check)

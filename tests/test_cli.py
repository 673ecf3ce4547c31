"""End-to-end CLI tests, from input files to outputs and reports. The malformed lines are synthetic."""

import io
from datetime import date
from decimal import Decimal

import pytest

from tests.support import error_line, create_df, play_line, collect_rows
from watchmill.cli import jobs, query, stream, upkeep
from watchmill.jobs.context import Report
from watchmill.plans.index import QUERIES, get_query_parameters
from watchmill.schemas import LOG_LINE_SCHEMA
from watchmill.sources.catalogue_csv import HEADER
from watchmill.sources.snapshots import SnapshotTable
from watchmill.streaming.inbox import LogInbox

LOG_LINES = [
    play_line(999, 1, 40, "2025-11-13 18:00:00"),
    play_line(999, 2, 30, "2025-11-13 18:30:00"),
    play_line(999, 1, 20, "2025-11-13 19:10:00"),
    play_line(5, 404, 60, "2026-01-01 10:00:00"),
    "[INFO] 2025-11-13 17:59:00|User:999|Login",
    *(error_line(5, code, "2025-11-13 18:00:00") for code in (503, 503, 500)),
    "@@garbage",
]
CATALOGUE_LINES = [
    HEADER,
    "1,Salt,Drama|Crime,$14.99,2020-01-01,ES",
    "2,Tide,,$9.99,,US",
    "2,Tide,,9.99,,US",
    "3,cut off",
]


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "log.txt").write_text("\r\n".join(LOG_LINES))
    (tmp_path / "movies.csv").write_text("\n".join(CATALOGUE_LINES))
    return [
        "--logs",
        str(tmp_path / "log.txt"),
        "--catalogue",
        str(tmp_path / "movies.csv"),
    ]


class TestJobsEndToEnd:
    @pytest.fixture
    def run(self, spark, inputs, tmp_path):
        def run_job(*args):
            output = io.StringIO()
            report = Report(output)
            result = jobs.dispatch(
                [*args, *inputs, "--output", str(tmp_path)], report, lambda: spark
            )
            assert (result.status, result.exit_code) == ("done", 0)
            return report.figures, output.getvalue()

        return run_job

    @pytest.fixture
    def published(self, spark, tmp_path):
        return lambda table_name: SnapshotTable(
            spark, str(tmp_path / table_name)
        ).read()

    def test_log_job(self, run, tmp_path):
        metrics, output = run("1")
        assert (
            metrics.items()
            >= {
                "raw_lines": 9,
                "valid_lines": 8,
                "discarded_lines": 1,
                "lines_503": 2,
            }.items()
        )
        assert "pct_503: 25.00%" in output
        assert LOG_LINES[0] in output
        error_counts_text = "".join(
            path.read_text() for path in (tmp_path / "error_counts").glob("part-*")
        )
        assert sorted(error_counts_text.split()) == ["500,1", "503,2"]

    def test_catalogue_job(self, run, published):
        metrics, output = run("2")
        expected = {
            "total_rows": 3,
            "duplicate_rows": 1,
            "exact_sum": Decimal("34.97"),
            "null_genres": 0,
        }
        assert metrics.items() >= expected.items()
        assert "subscription_price: double" in output
        clean_df = published("clean_catalogue").select("genres", "subscription_price")
        assert collect_rows(clean_df) == [
            *[("-Unknown-", 9.99)] * 2,
            ("Drama|Crime", 14.99),
        ]

    def test_genre_job(self, run, published):
        metrics, _ = run("3")
        assert (
            metrics.items()
            >= {
                "info_lines": 5,
                "plays": 4,
                "catalogue_rows": 3,
                "joined_rows": 4,
            }.items()
        )
        ranking_df = published("genre_ranking")
        assert collect_rows(ranking_df) == [("Crime", 60, 1, 1), ("Drama", 60, 1, 2)]

    def test_binge_job(self, run, published):
        metrics, output = run("4", "--users", "5", "999")
        assert published("checked_users").count() == 4
        assert metrics == {"plays": 4}
        assert "-10.0" in output.partition("negative gaps")[2]
        assert collect_rows(published("top_binge_users")) == [(1, 999, 1)]

    def test_warehouse_job_is_idempotent(self, run, tmp_path):
        assert run("5")[0] == run("5")[0] == {"joined_rows": 4}
        assert {path.name for path in tmp_path.glob("warehouse/year=2025/*")} == {
            "country=ES",
            "country=US",
        }


@pytest.mark.parametrize(
    ("arguments", "status", "exit_code", "message"),
    [
        ([], "usage", 1, "usage:"),
        (["6"], "unknown_job", 0, "no job 6"),
        (["one"], "unknown_job", 0, "no job one"),
        (["3", "--logs", "a"], "usage", 1, "needs --catalogue and --output"),
    ],
)
def test_invalid_arguments_do_not_start_spark(arguments, status, exit_code, message):
    output = io.StringIO()
    result = jobs.dispatch(arguments, Report(output), get_session=pytest.fail)
    assert result[1:] == (None, status, exit_code, None)
    assert message in output.getvalue()


def test_lists_queries_with_descriptions(capsys):
    assert query.main([]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_query_writes_result_to_parquet(spark, small_tables, tmp_path):
    assert (
        query.main(
            [
                "log_health_totals",
                "--data",
                small_tables,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(output_df) == collect_rows(
        QUERIES["log_health_totals"](spark, small_tables)
    )


def test_query_accepts_parameters_and_explains_plan(
    spark, small_tables, tmp_path, capsys
):
    query.main(
        [
            "top_genres",
            "--data",
            small_tables,
            "--output",
            f"{tmp_path}/out",
            "--set",
            "count=3",
            "--explain",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    assert "Physical Plan" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_query_parameters(name)]
)
def test_query_rejects_unknown_parameter(name, capsys):
    with pytest.raises(SystemExit):
        query.main([name, "--data", "unused", "--set", "colour=red"])
    assert "no parameter colour" in capsys.readouterr().err


def test_stream_processes_inbox_backlog(spark, inputs, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    LogInbox(spark, inbox_dir).deliver(
        create_df(spark, LOG_LINE_SCHEMA, [(1, date(2025, 11, 13), LOG_LINES[0])])
    )
    assert (
        stream.main(
            [
                "warehouse_ingest",
                "--inbox",
                inbox_dir,
                "--output",
                str(tmp_path),
                *inputs[2:],
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "warehouse_ingest/warehouse")).select("title")
    ) == [("Salt",)]


def test_upkeep_loads_compacts_and_refreshes(spark, inputs, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    for delivery_id in ("first", "second", "second"):
        upkeep.main(["load", delivery_id, *inputs, *warehouse_args])
    upkeep.main(["compact", *warehouse_args])
    upkeep.main(["refresh", "2025", *inputs, *warehouse_args])
    assert capsys.readouterr().out.splitlines()[1:] == [
        "Delivery second is now loaded.",
        "Delivery second was already loaded.",
        "files_before: 4",
        "files_after: 2",
        "rows_2025: 4",
    ]

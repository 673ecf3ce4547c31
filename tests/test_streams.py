"""Tests for streaming state between batches and after a crash. Final results are covered in ``test_plans``."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import unix_seconds

from tests.support import (
    error_line,
    create_df,
    create_movies_df,
    get_physical_plan,
    play_line,
    create_plays_df,
    collect_rows,
)
from watchmill.operators.plays import get_timed_plays
from watchmill.schemas import LOG_LINE_SCHEMA
from watchmill.session import build_session, clone_session
from watchmill.streaming.base import split_into_date_ranges
from watchmill.streaming.errors import ErrorCounts, FailedStarts, OverloadAlerts
from watchmill.streaming.inbox import LogInbox
from watchmill.streaming.plays import DistinctPlays, GenreWatchTime, WarehouseIngest
from watchmill.streaming.update_table import UpsertTable
from watchmill.streaming.users import BingeCounts, UserVisits


class DailyLogFeed:
    """Delivers daily logs for January 2026 and starts a new job instance for each delivery."""

    def __init__(self, spark, base_dir, job_class, *job_args):
        self.inbox = LogInbox(spark, str(base_dir / "inbox"))
        self.start = lambda: job_class(self.inbox, str(base_dir), *job_args)
        self._folder = base_dir

    def deliver(self, day: int, *lines: str) -> list[tuple]:
        rows = [
            (100 * day + index, date(2026, 1, day), line)
            for index, line in enumerate(lines)
        ]
        self.inbox.deliver(create_df(self.inbox.spark, LOG_LINE_SCHEMA, rows))
        return self.catch_up()

    def close(self) -> list[tuple]:
        self.inbox.close()
        return self.catch_up()

    def catch_up(self) -> list[tuple]:
        job = self.start()
        job.catch_up()
        return collect_rows(job.result())

    def repeat_last_batch(self) -> list[tuple]:
        """Replay the last batch, simulating a crash between the output write and the checkpoint commit."""
        for commits_dir in self._folder.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()
        return self.catch_up()


def test_error_counts_are_published_after_each_batch(spark, tmp_path):
    feed = DailyLogFeed(spark, tmp_path, ErrorCounts)
    jan_1 = date(2026, 1, 1)
    jan_2 = date(2026, 1, 2)
    assert feed.deliver(1, error_line(1, 500, "")) == [("500", 1, jan_1, jan_1)]
    counts = feed.deliver(2, error_line(1, 500, ""), "[ERROR]")
    assert (
        counts
        == [("500", 2, jan_1, jan_2), ("UNKNOWN", 1, jan_2, jan_2)]
        == feed.repeat_last_batch()
    )


def test_overload_alert_waits_for_late_data_and_is_written_once(spark, tmp_path):
    feed = DailyLogFeed(spark, tmp_path, OverloadAlerts)
    overload_line = error_line(1, 503, "2026-01-01 00:00:00")
    assert feed.deliver(1, overload_line, overload_line) == []
    assert feed.deliver(2, "[INFO] 2026-01-02 23:59:59|Login") == []
    assert feed.deliver(2, overload_line, "[INFO] 2026-01-01 00:09:59|Login") == []
    alerts = feed.deliver(
        4,
        overload_line,
        "[INFO] 2037-01-01 00:00:00|Login",
        "[INFO] 2026-01-04 12:00:00|Login",
    )
    assert alerts == [(datetime(2026, 1, 1), 4, 3, 75.0)] == feed.repeat_last_batch()
    assert collect_rows(feed.start().not_on_time().select("line_id")) == [
        (400,),
        (401,),
    ]


def test_failed_start_is_matched_across_midnight_and_batches(spark, tmp_path):
    feed = DailyLogFeed(spark, tmp_path, FailedStarts)
    assert feed.deliver(1, error_line(1, 500, "2026-01-01 23:59:40")) == []
    assert feed.deliver(2, play_line(1, 8, 0, "2026-01-01 23:59:30")) == []
    assert (
        feed.deliver(
            3,
            error_line(1, 500, "2026-01-02 00:01:30"),
            error_line(1, 500, "2026-01-01 23:59:50"),
        )
        == []
    )
    failed_starts = feed.deliver(4, error_line(2, 500, "2026-01-04 10:00:00"))
    assert (
        failed_starts
        == [(200, 1, 8, 2, 10)]
        == feed.repeat_last_batch()
        == feed.close()
    )
    assert collect_rows(feed.start().not_on_time().select("line_id")) == [(301,)]


def test_warehouse_ingests_each_line_exactly_once(spark, tmp_path):
    feed = DailyLogFeed(
        spark, tmp_path, WarehouseIngest, create_movies_df(spark, (8, "a"))
    )
    line = play_line(1, 8, 5, "1999-01-01")
    feed.deliver(1, line, play_line(1, 9, 5, "2026-01-01"))
    stored_rows = feed.deliver(2, line)
    assert [row[0] for row in stored_rows] == [100, 200]
    assert feed.repeat_last_batch() == stored_rows


def test_late_play_updates_its_four_sliding_windows(spark, tmp_path):
    feed = DailyLogFeed(
        spark,
        tmp_path,
        GenreWatchTime,
        create_movies_df(spark, (8, "a", "Drama|Drama")),
    )
    feed.deliver(1, play_line(1, 8, 5, "2026-01-01 18:00:00"))
    windows = feed.deliver(30, play_line(1, 8, 1, "2026-01-01 23:59:59"))
    assert windows == [
        (datetime(2026, 1, 1, hour), "Drama", 4, 12) for hour in (0, 6, 12, 18)
    ]
    assert feed.repeat_last_batch() == windows


def test_reformatted_play_is_deduplicated_weeks_later(spark, tmp_path):
    feed = DailyLogFeed(spark, tmp_path, DistinctPlays)
    initial_rows = feed.deliver(
        1,
        play_line(1, 8, 5, "2026-01-01 10:00:00"),
        play_line(1, 8, 5, ""),
        play_line(1, 8, 5, ""),
    )
    reformatted_line = play_line("+01", 8, "5|", "2026-01-01 10:00:00")
    final_rows = feed.deliver(
        30, reformatted_line, play_line(1, 8, 5, ""), play_line(2, 8, 5, "")
    )
    assert len(initial_rows) == 2
    assert (
        final_rows
        == [*initial_rows, (2, 8, 5, "", date(2026, 1, 30))]
        == feed.repeat_last_batch()
    )


def test_late_plays_add_and_retract_binges(spark, tmp_path):
    feed = DailyLogFeed(spark, tmp_path, BingeCounts)
    new_year_ts = "2026-01-01 00:05:00"
    on_time_lines = [
        play_line(1, 8, 60, "2025-12-31 23:00:00"),
        play_line(1, 9, 60, new_year_ts),
        play_line(2, 9, 60, new_year_ts),
    ]
    assert feed.deliver(1, *on_time_lines) == [(1, 1, new_year_ts)]
    late_lines = [
        play_line(1, 7, 1, "2025-12-31 23:30:00"),
        play_line(2, 7, 1_440, "2025-12-31 00:00:00"),
    ]
    assert (
        feed.deliver(20, *late_lines)
        == [(2, 1, new_year_ts)]
        == feed.repeat_last_batch()
    )


def test_visit_ends_after_20_minute_inactivity_gap(spark, tmp_path):
    feed = DailyLogFeed(spark, tmp_path, UserVisits)
    assert (
        feed.deliver(
            1,
            play_line(1, 8, 60, "2026-01-01 10:00:00"),
            play_line(1, 8, 10, "2026-01-01 11:30:00"),
        )
        == []
    )
    feed.deliver(
        2,
        play_line(1, 8, -5, "2026-01-01 11:19:59"),
        play_line(1, 8, 0, "2026-01-01 12:00:00"),
    )
    expected_visits = [
        (1, datetime(2026, 1, 1, 10), datetime(2026, 1, 1, 11, 40), 3, 70),
        (1, datetime(2026, 1, 1, 12), datetime(2026, 1, 1, 12), 1, 0),
    ]
    assert feed.close() == expected_visits == feed.repeat_last_batch()


def test_extreme_play_durations_keep_visit_open(spark, tmp_path):
    first_ts = "2026-01-01 10:00:00"
    second_ts = "2026-01-01 15:00:00"
    start_epoch = 1_767_261_600
    durations = [10**10 + 1, 10**12, 2**63 - 1]
    lines = [
        play_line(user_id, 8, *play)
        for user_id, minutes in enumerate(durations)
        for play in ((minutes, first_ts), (5, second_ts))
    ]
    job = DailyLogFeed(spark, tmp_path, UserVisits).start()
    visits_df = job.replay(
        create_df(
            spark,
            LOG_LINE_SCHEMA,
            [(line_id, date(2026, 1, 1), line) for line_id, line in enumerate(lines)],
        )
    )
    assert collect_rows(
        visits_df.withColumns(
            {name: unix_seconds(name) for name in ("visit_start", "visit_end")}
        )
    ) == [
        (0, start_epoch, start_epoch + 60 * durations[0], 2, durations[0] + 5),
        (1, start_epoch, None, 2, durations[1] + 5),
        (2, start_epoch, None, 2, None),
    ]
    assert job.not_on_time().isEmpty()


@pytest.mark.parametrize("job", [DistinctPlays, BingeCounts])
def test_batch_reads_only_affected_day_partitions(spark, tmp_path, job):
    feed = DailyLogFeed(spark, tmp_path, job)
    days = ["2025-11-05", *(f"2026-01-{day:02d}" for day in range(1, 31))]
    feed.deliver(
        30,
        play_line(1, 8, 60, "N/A"),
        *(play_line(1, 8, 60, f"{day} 10:00:00") for day in days),
    )
    unaffected_files = [
        path
        for path in tmp_path.glob("plays/day=*/*.parquet")
        if path.parent.name[-3:] not in ("-17", "-30")
    ]
    assert len(unaffected_files) == 30
    for path in [*unaffected_files, *tmp_path.glob("days/month=2025-11/*.parquet")]:
        path.write_text("made unreadable for this test")

    lines = [play_line(1, 9, 5, f"2026-01-{day} 11:05:00") for day in (17, 30)]
    feed.inbox.deliver(
        create_df(
            spark,
            LOG_LINE_SCHEMA,
            [(line_id, date(2026, 1, 31), line) for line_id, line in enumerate(lines)],
        )
    )
    stream = feed.start()
    stream.catch_up()
    assert (
        spark.read.parquet(
            *(f"{tmp_path}/plays/day=2026-01-{day}" for day in (17, 30))
        ).count()
        == 4
    )
    assert job is DistinctPlays or collect_rows(stream.result()) == [
        (1, 2, "2026-01-30 11:05:00")
    ]


def test_genre_windows_do_not_replicate_catalogue_too_large_to_broadcast(
    spark, tmp_path, as_if_large
):
    job = DailyLogFeed(
        spark, tmp_path, GenreWatchTime, create_movies_df(spark, (8, "a", "Drama"))
    ).start()
    totals_df = job.window_totals(
        get_timed_plays(
            create_plays_df(spark, *[(1, 8, 5, "2026-01-01 18:00:00")] * 500)
        )
    )
    assert "SortMergeJoin" in get_physical_plan(
        totals_df
    ) and "Generate" not in get_physical_plan(totals_df)


def test_backlog_is_split_into_bounded_date_ranges():
    days = [date(2026, 1, day) for day in (1, 2, 4, 5, 6, 7)]
    date_ranges = split_into_date_ranges(
        dict(zip(days, [4, 6, 1, 30, 5, 5])), max_lines=10
    )
    assert [(start.day, end.day) for start, end in date_ranges] == [
        (1, 2),
        (4, 4),
        (5, 5),
        (6, 7),
    ]


def test_stream_config_does_not_leak_into_caller_session(spark, as_if_large):
    original_conf = build_session().conf.getAll
    inherited_conf = {
        key: value
        for key, value in original_conf.items()
        if key.startswith(("spark.sql.", "spark.watchmill."))
    }
    assert (
        clone_session(spark, UserVisits.settings).conf.getAll.items()
        >= (inherited_conf | UserVisits.settings).items()
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job",
    [ErrorCounts, OverloadAlerts, FailedStarts, DistinctPlays, BingeCounts, UserVisits],
)
def test_stream_result_is_empty_before_any_file_arrives(spark, tmp_path, job):
    assert DailyLogFeed(spark, tmp_path, job).catch_up() == []


def test_upsert_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], fold_every=2)
    for batch_id, changes in enumerate(
        [[(1, 1), (2, 1), (3, 1)], [(2, 2)], [(3, None)], [], [(4, 5)]]
    ):
        table.update(create_df(spark, schema, changes), batch_id)
    table.update(create_df(spark, schema, [(4, -1)]), 4)
    assert collect_rows(table.read()) == [(1, 1), (2, 2), (3, None), (4, 5)]
    [snapshot_dir] = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert snapshot_dir.startswith("000000000004")

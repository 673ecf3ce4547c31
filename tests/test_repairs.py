"""Tests that repairs recover only unambiguous data. The malformed lines are synthetic."""

from tests.support import (
    create_lines_df,
    create_movies_df,
    play_line,
    create_plays_df,
    collect_rows,
)
from watchmill.operators import repairs, watch_time
from watchmill.operators.plays import rejected_lines

TIME = "2025-11-13 08:00:00"
LINE = play_line(1, 2, 3, TIME)


def get_recovered_plays(spark, *lines):
    return collect_rows(
        repairs.recover_plays(rejected_lines(create_lines_df(spark, *lines))).drop(
            "reason"
        )
    )


def test_recovers_plays_with_minor_formatting_errors(spark):
    reordered_line = f"[INFO]  {TIME}|Dur: 3 |Play:Movie_2| User:1"
    lines = [
        f" {LINE}",
        LINE.lower(),
        f"{LINE}|Device:tv",
        reordered_line,
        f"{LINE}[ERROR] t|Code:503",
        LINE + LINE,
    ]
    assert get_recovered_plays(spark, *lines) == [
        (line_id, 1, 2, 3, TIME) for line_id in (1, 2, 3, 4, 5, 6, 6)
    ]


def test_recovery_skips_ambiguous_lines_and_valid_plays(spark):
    assert (
        get_recovered_plays(
            spark,
            LINE,
            f"{LINE}.5",
            f"{LINE}|User:9",
            LINE[:-6],
            LINE[8:],
            LINE.replace("INFO", "WARN"),
        )
        == []
    )


def test_repairs_only_unambiguous_timestamps_with_second_precision(spark):
    repairable = [
        "2025-11-13T08:00:00Z",
        f" {TIME}.999",
        "13/11/2025 08:00:00",
        "2025-11-13 8:00:00",
        "1763020800",
    ]
    unrepairable = [
        "",
        "2025-11-13",
        "2025-02-30 08:00:00",
        "2025-11-13 25:00:00",
        f"{TIME}+01:00",
        "20251113",
    ]
    repaired_df = repairs.repair_timestamps(
        create_plays_df(
            spark, *((1, 2, 3, ts) for ts in [TIME, *repairable, *unrepairable])
        )
    )
    expected = dict.fromkeys(repairable, TIME) | dict.fromkeys(unrepairable)
    assert (
        dict(collect_rows(repaired_df.select("timestamp", "repaired_timestamp")))
        == expected
    )


def test_corrected_minutes_deduplicate_plays_and_genres(spark):
    movies_df = create_movies_df(
        spark, (2, "a", "Drama|drama"), (2, "a", " Drama|"), (3, "b", "Drama")
    )
    plays_df = create_plays_df(
        spark, (1, 2, 50, TIME), (1, 2, 50, TIME), (1, 3, -100, TIME)
    )
    assert collect_rows(
        repairs.compute_corrected_genre_minutes(plays_df, movies_df)
    ) == [("", 100, 50, 100.0), ("Drama", 200, 50, 300.0)]


def test_counted_minutes_reconcile_with_genre_ranking(spark):
    movies_df = create_movies_df(
        spark, (1, "a", "Drama||"), (2, "b", " |crime"), (3, "c", ""), (4, "d", None)
    )
    plays_df = create_plays_df(
        spark, *((1, movie, 10**movie, TIME) for movie in range(1, 6))
    )
    ranking_df = watch_time.sum_minutes_by_genre(
        watch_time.sum_minutes_by_movie(plays_df), movies_df
    )
    counted_minutes = sum(
        row.counted_minutes
        for row in repairs.compute_corrected_genre_minutes(
            plays_df, movies_df
        ).collect()
    )
    assert (
        counted_minutes
        == sum(row.total_minutes for row in ranking_df.collect())
        == 1_230
    )

"""Tests queries on small synthetic edge-case inputs against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    error_line,
    sort_rows,
    play_line,
    collect_rows,
)
from watchmill.plans.index import QUERIES

DAY, NEXT_DAY = date(2026, 1, 5), date(2026, 1, 6)
EXAMPLES = {}


def example(query_name: str, gives: list[tuple], **tables: list[tuple]) -> None:
    EXAMPLES[query_name] = tables, gives


def timestamp_at(time: str, day: date | str = DAY) -> str:
    return f"{day} {time}:00"[:19]


def noon_on(day: date | str) -> str:
    return timestamp_at("12:00", day)


def log(*lines: str) -> list[tuple]:
    return [(line_id, DAY, line) for line_id, line in enumerate(lines, start=1)]


def export(*lines: str) -> list[tuple]:
    return list(
        enumerate(["id,title,genres,subscription_price,release_date,country", *lines])
    )


def movie(
    movie_id, title=None, genres=None, price=None, release=None, country=None
) -> tuple:
    return movie_id, title, genres, price, release, country


example(
    "errors_503",
    server_logs=log(
        "[ERROR] Code:503",
        "[ERROR] User:503",
        "[ERROR] 502",
        "[INFO] 503",
        "[ERROR]: 503",
        "[ERROR]503",
    ),
    gives=[(1, "Code:503"), (2, "User:503")],
)
example(
    "log_line_shapes",
    server_logs=[
        (2, NEXT_DAY, "a12 b3"),
        (5, DAY, "a7 b456"),
        (9, DAY, ""),
        (11, DAY, "A1 b1"),
    ],
    gives=[
        ("a# b#", 2, DAY, NEXT_DAY, 2),
        ("", 1, DAY, DAY, 9),
        ("A# b#", 1, DAY, DAY, 11),
    ],
)
example(
    "error_rate_hourly",
    server_logs=log(
        f"[INFO] {timestamp_at('10:00')}|Login",
        f"[WARN] {timestamp_at('10:00')}",
        *(error_line(1, code, timestamp_at("10:59:59")) for code in (500, 503, 404)),
        error_line(1, 502, timestamp_at("11:00")),
        error_line(1, 502, "N/A"),
    ),
    gives=[
        (datetime(2026, 1, 5, 10), 4, 3, 1, 0, 1, 1, 75.0),
        (datetime(2026, 1, 5, 11), 1, 1, 0, 1, 0, 0, 100.0),
    ],
)
example(
    "catalogue_null_profile",
    movies_csv=export(
        "1,A,,free,,ES", ",B,N/A,,,", "2,C,Drama,$1,2020, ", "malformed,,,,,"
    ),
    gives=[
        ("id", 1, 1, 3),
        ("title", 0, 0, 3),
        ("genres", 1, 1, 3),
        ("subscription_price", 1, 2, 3),
        ("release_date", 2, 2, 3),
        ("country", 1, 1, 3),
    ],
)
example(
    "catalogue_value_profile",
    movies_csv=export("1,A,,,,", "1, A,,,,", "200,A,,,,"),
    gives=[("id", 3, 2, 0, 3, "1", 2), ("title", 3, 2, 1, 2, "A", 2)],
)
example(
    "movies_distinct",
    movies_csv=export("1,A,,$7.99,,", "1,A,,7.990,,", "1,A,,free,,", "1,A,,,,"),
    gives=[movie(1, "A", price=7.99), movie(1, "A")],
)
example(
    "catalogue_relisted_titles",
    movies=[
        *(
            movie(movie_id, title, release="2020")
            for movie_id, title in [
                (3, "Salt  Mine"),
                (1, " salt mine "),
                (4, "É"),
                (5, "é"),
            ]
        ),
        movie(1, "SALT MINE", release="2020"),
        movie(2, "Salt Mine", release="2021"),
    ],
    gives=[("salt mine", "2020", 1, 1, 2), ("salt mine", "2020", 3, 1, 2)],
)
example(
    "catalogue_changes",
    movies=[movie(1, "B", "Drama"), movie(1, "A", "Drama"), movie(2, "Same")],
    movies_csv=export("1,Superseded,,,,", "1,A,,$1,,", "2,Same,,,,", "3,New,,,,"),
    gives=[(1, "genres", "Drama", None), (1, "subscription_price", None, "$1")],
)
example(
    "catalogue_spellings",
    movies_csv=export("1,,Drama|drama|,,,US", "2,, Drama|Drama,,,us"),
    gives=[
        ("genres", "Drama", 2, "Drama"),
        ("genres", "drama", 1, "Drama"),
        ("genres", " Drama", 1, "Drama"),
        ("country", "US", 1, "US"),
        ("country", "us", 1, "US"),
    ],
)
example(
    "catalogue_join_audit",
    movies=[
        movie(1, "a"),
        movie(1, "b"),
        movie(2),
        movie(2),
        movie(3),
        movie(4),
        movie(None),
    ],
    play_history=[(1, movie_id, 1, "") for movie_id in (1, 2, 2, 4, 5)],
    gives=[
        (1, 1, 2, 2, 2, "conflicting"),
        (2, 2, 2, 1, 4, "repeated"),
        (3, 0, 1, 1, 0, "unwatched"),
        (4, 1, 1, 1, 1, "ok"),
        (5, 1, 0, 0, 0, "unlisted"),
    ],
)
example(
    "genre_monthly_trend",
    movies=[movie(1, genres="A"), movie(2, genres="B")],
    play_history=[
        (1, 1, 30, noon_on("2024-12-31")),
        (1, 2, 10, noon_on("2024-12-01")),
        (1, 1, 50, noon_on("2025-01-01")),
        (1, 1, 5, noon_on("2025-03-01")),
        (1, 2, -5, noon_on("2025-03-01")),
    ],
    gives=[
        ("2024-12", "A", 30, 0.75, None, 30),
        ("2024-12", "B", 10, 0.25, None, 10),
        ("2025-01", "A", 50, 1.0, 20, 80),
        ("2025-03", "A", 5, None, None, 85),
        ("2025-03", "B", -5, None, None, 5),
    ],
)
example(
    "watch_time_rollup",
    movies=[movie(1, country="ES"), movie(2, country="")],
    play_history=[(1, 1, 10, "2025"), (1, 2, 20, "N/A"), (2, 1, 40, "N/A")],
    gives=[
        ("year_country", 2025, "ES", 1, 1, 10),
        ("year_country", None, None, 1, 1, 20),
        ("year_country", None, "ES", 1, 1, 40),
        ("year", 2025, None, 1, 1, 10),
        ("year", None, None, 2, 2, 60),
        ("country", None, "ES", 2, 2, 50),
        ("country", None, None, 1, 1, 20),
        ("total", None, None, 3, 2, 70),
    ],
)
example(
    "top_movies_by_year_country",
    movies=[
        *(movie(movie_id, "b", country="ES") for movie_id in range(1, 12)),
        movie(11, "a", country="ES"),
    ],
    play_history=[
        *((1, movie_id, 10, "2025") for movie_id in range(1, 13)),
        (2, 11, 1, "2025"),
    ],
    gives=[
        (2025, "ES", 1, 11, "a", 11, 2),
        *(
            (2025, "ES", movie_id + 1, movie_id, "b", 10, 1)
            for movie_id in range(1, 10)
        ),
    ],
)
example(
    "watch_time_by_price",
    movies=[
        movie(movie_id, price=price)
        for movie_id, price in [
            (1, "$7.995"),
            (1, "$9"),
            (2, "8"),
            (3, "free"),
            (4, "$1"),
        ]
    ],
    play_history=[(1, 1, 10, ""), (1, 2, 20, ""), (2, 3, 5, ""), (2, 9, 99, "")],
    gives=[
        (Decimal("8.00"), 2, 2, 1, 30),
        (None, 1, 1, 1, 5),
        (Decimal("1.00"), 1, 0, 0, 0),
    ],
)
example(
    "watch_time_by_release_age",
    movies=[
        movie(movie_id, release=str(DAY - timedelta(age_days)))
        for movie_id, age_days in enumerate([-1, 0, 29, 30, 364, 365])
    ],
    play_history=[(1, movie_id, 2**movie_id, noon_on(DAY)) for movie_id in range(7)],
    gives=[
        ("2026-01", "before_release", 1, 1, 1),
        ("2026-01", "first_month", 2, 2, 2 + 4),
        ("2026-01", "first_year", 2, 2, 8 + 16),
        ("2026-01", "back_catalogue", 1, 1, 32),
        ("2026-01", "unknown", 1, 1, 64),
    ],
)
example(
    "overlapping_plays",
    server_logs=log(
        play_line(1, 1, 60, timestamp_at("10:00")),
        play_line(1, 1, 10, timestamp_at("10:30:30")),
        play_line(1, 1, 5, timestamp_at("10:40:30")),
        play_line(2, 1, 5, timestamp_at("10:10")),
    ),
    gives=[(2, 1, timestamp_at("10:30:30"), timestamp_at("10:00"), -29.5)],
)
example(
    "overlapping_plays_by_user",
    play_history=[
        *[(1, 1, 60, timestamp_at("10:00"))] * 2,
        (1, 1, 5, timestamp_at("10:30")),
        (1, 1, 5, "N/A"),
        (2, 1, 60, timestamp_at("10:00")),
        (2, 1, 60, timestamp_at("11:00")),
    ],
    gives=[(1, 4, 2, 0.5, -60.0)],
)
example(
    "binge_rate_by_genre",
    movies=[movie(1, genres="A|B|A"), movie(2, genres="B")],
    play_history=[
        (1, movie_id, 10, timestamp_at(time))
        for movie_id, time in [(1, "10:00"), (9, "10:15"), (2, "10:45"), (1, "10:55")]
    ],
    gives=[("A", 2, 1, 0.5), ("B", 3, 1, 1 / 3), ("-Unknown-", 1, 0, 0.0)],
)
example(
    "binge_rate_after_errors",
    server_logs=log(
        *(
            play_line(1, 1, 30, timestamp_at(time))
            for time in ("10:00", "10:35", "12:00")
        ),
        *(
            error_line(1, code, timestamp_at(time))
            for code, time in [(503, "10:00"), (500, "10:20"), (502, "11:05")]
        ),
    ),
    gives=[("503", 1, 1, 1.0), (None, 2, 0, 0.0)],
)
example(
    "binge_threshold_sweep",
    play_history=[
        *((1, 1, 0, timestamp_at(time)) for time in ("10:00", "10:05", "10:05")),
        *((2, 1, 0, timestamp_at(time)) for time in ("10:00", "11:00", "11:59:59")),
    ],
    gives=[
        (5, 0, 0, 0.0),
        *((threshold, 1, 1, 0.25) for threshold in (10, 15, 20, 30, 45)),
        (60, 2, 2, 0.5),
    ],
)
example(
    "next_movie_transitions",
    play_history=[
        *((user_id, 1, 10, timestamp_at("10:00")) for user_id in range(6)),
        *(
            (user_id, next_movie_id, 10, timestamp_at("10:15"))
            for user_id, next_movie_id in enumerate([5, 5, 4, 3, 2, 1])
        ),
    ],
    gives=[(1, 1, 5, 2, 0.4), (1, 2, 2, 1, 0.2), (1, 3, 3, 1, 0.2)],
)
example(
    "user_viewing_profile",
    movies=[movie(1, genres="B|A"), movie(2, genres="C")],
    play_history=[
        (1, 1, 30, noon_on("2025-01-31")),
        (1, 1, 30, noon_on("2025-02-01")),
        (1, 2, 70, noon_on("2025-02-03")),
        (1, 2, -20, "N/A"),
        (2, 9, 5, ""),
    ],
    gives=[(1, 4, 2, 110, 3, date(2025, 2, 3), 2, "A"), (2, 1, 1, 5, 0, None, 0, None)],
)
example(
    "active_users_rolling",
    play_history=[
        (day_offset, 1, 1, noon_on(date(2025, 1, 1) + timedelta(day_offset)))
        for day_offset in (0, 6, 7, 29, 30, 30)
    ],
    gives=[
        (date(2025, 1, 1), 1, 1, 1, 1.0),
        (date(2025, 1, 7), 1, 2, 2, 0.5),
        (date(2025, 1, 8), 1, 2, 3, 1 / 3),
        (date(2025, 1, 30), 1, 1, 4, 0.25),
        (date(2025, 1, 31), 1, 2, 4, 0.25),
    ],
)
example(
    "cohort_retention",
    play_history=[
        *((user_id, 1, 1, noon_on("2024-12-31")) for user_id in (1, 2)),
        *((user_id, 1, 1, noon_on("2025-02-01")) for user_id in (1, 1, 3)),
    ],
    gives=[
        ("2024-12", 0, 2, 2, 1.0),
        ("2024-12", 2, 1, 2, 0.5),
        ("2025-02", 0, 1, 1, 1.0),
    ],
)
example(
    "trending_movies_weekly",
    play_history=[
        *((1, movie_id, 1, "2025-01-05 23:59:59") for movie_id in (1, 2)),
        *(
            (user_id, movie_id, 1, "2025-01-06 00:00:00")
            for user_id, movie_id in [(1, 1), (2, 1), (2, 1), (1, 2)]
        ),
        (1, 1, 1, noon_on("2025-01-20")),
    ],
    gives=[
        (date(2024, 12, 30), 1, 1, 1, 0, 1),
        (date(2024, 12, 30), 2, 2, 1, 0, 1),
        (date(2025, 1, 6), 1, 1, 2, 1, 1),
        (date(2025, 1, 20), 1, 1, 1, 0, 1),
    ],
)
example(
    "frequent_genre_sets",
    movies=[movie(1, genres="A"), movie(2, genres="B"), movie(3, genres="C")],
    play_history=[
        (user_id, movie_id, 1, noon_on(DAY))
        for movie_id, num_users in [(1, 200), (2, 2), (3, 1), (4, 201)]
        for user_id in range(num_users)
    ],
    gives=[("A", 1, 200, 1.0), ("B", 1, 2, 0.01), ("A|B", 2, 2, 0.01)],
)
example(
    "revenue_allocation",
    movies=[movie(1, price="$1"), movie(2, price="$0.50")],
    play_history=[
        *((1, movie_id, 10, noon_on(DAY)) for movie_id in (1, 2, 3, 3)),
        *(
            (2, movie_id, minutes, noon_on(DAY))
            for movie_id, minutes in [(1, 0), (2, 2), (3, 1)]
        ),
        (1, 3, 5, noon_on("2026-02-01")),
    ],
    gives=[
        ("2026-01", 1, 1, 10, Decimal("0.34")),
        ("2026-01", 2, 2, 12, Decimal("0.33") + Decimal("0.33")),
        ("2026-01", 3, 2, 11, Decimal("0.33") + Decimal("0.17")),
        ("2026-02", 3, 1, 5, Decimal(0)),
    ],
)
example(
    "search_demand_report",
    movies_csv=export(
        "1,Salt Mine,,,,", "2,The MINE of salt,,,,", "3,Salt,,,,", "3,Mine é,,,,"
    ),
    server_logs=log(
        *(
            f"[INFO] t|User:1|Search:{text}"
            for text in ("mine, SALT", "Mine|salt", "salt salt", "É", "?!")
        ),
        "[INFO] t|User:guest|Search:mine salt",
        "[INFO] t|Search:salt",
        play_line(1, 2, 1, ""),
    ),
    gives=[("mine salt", 3, 1, 2, 2), ("salt salt", 1, 1, 3, 2), ("É", 1, 1, 0, None)],
)
example(
    "play_drift_report",
    play_history=[(1, 1, 10, timestamp_at("10:00")), (1, 2, 20, timestamp_at("11:00"))],
    server_logs=log(
        play_line(1, 1, 10, timestamp_at("10:00", NEXT_DAY)), play_line(2, 3, 10, "N/A")
    ),
    gives=[
        ("movie", 2, 2, 0, 0, 0.5),
        ("duration", 2, 2, 0, 0, 0.5),
        ("hour", 2, 1, 0, 1, 0.5),
        ("weekday", 2, 1, 0, 1, 1.0),
        ("gap", 1, 0, 1, 2, None),
    ],
)
example(
    "viewing_mart_build",
    movies=[movie(1, "Old"), movie(2, "Same"), movie(2, "Same")],
    movies_csv=export("1,New,,,,", "2,Same,,,,", "3,Added,,,,"),
    play_history=[
        (1, 1, 1, "2025-10-31 23:59:59"),
        (1, 1, 2, "N/A"),
        (1, 9, 4, ""),
        (1, 2, 16, noon_on(DAY)),
    ],
    server_logs=log(play_line(1, 1, 8, "2025-11-01 00:00:00")),
    gives=[
        (1, 1, 1, "Old", None, None, None, None, 2, 3),
        (1, 2, 2, "New", None, None, None, None, 1, 8),
        (2, 1, 3, "Same", None, None, None, None, 1, 16),
        (3, 1, 4, "Added", None, None, None, None, 0, 0),
        (9, 0, 5, None, None, None, None, None, 1, 4),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since small queries spend most of their time waiting."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in query_names
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(
            lambda name: collect_rows(QUERIES[name](spark, data_dirs[name])), name
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), sort_rows(EXAMPLES[name][1]))

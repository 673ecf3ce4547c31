"""Tests for the conversion funnel from logins, searches and previews to plays."""

from datetime import date

from tests.support import create_lines_df, play_line, collect_rows
from watchmill.operators.funnel import parse_activities, compute_play_conversion
from watchmill.operators.plays import parse_plays


def test_conversion_requires_play_by_same_user_within_window(spark):
    lines_df = create_lines_df(
        spark,
        "[INFO] 2025-01-01 23:39:59|User:1|Login",
        "[INFO] 2025-01-01 23:40:00|User:1|Search:salt",
        "[INFO] 2025-01-01 23:50:00|User:2|Search:salt",
        play_line(1, 7, 30, "2025-01-02 00:10:00"),
        "[INFO] 2025-01-02 00:10:00|User:1|Preview:Movie_7|Dur:1",
        "[INFO] 2025-01-02 00:10:01|User:1|Preview:Movie_8|Dur:1",
        "[INFO] 2025-01-02 00:00:00|User:guest3|Login",
        "[INFO] N/A|User:1|Login",
    )
    assert collect_rows(
        compute_play_conversion(parse_activities(lines_df), parse_plays(lines_df))
    ) == [
        (date(2025, 1, 1), "Login", 1, 0, None, 0.0),
        (date(2025, 1, 1), "Search", 2, 1, 1_800.0, 0.5),
        (date(2025, 1, 2), "Preview", 2, 1, 0.0, 0.5),
    ]

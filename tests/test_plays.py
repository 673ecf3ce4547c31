"""Tests for parsing plays from the log. The malformed lines are synthetic."""

import random
import re

from tests.support import create_lines_df, play_line, create_plays_df, collect_rows
from watchmill.operators.plays import parse_plays, profile_data_quality, rejected_lines

TIME = "2025-11-13 18:00:00"


def reference_parse_play(line: str) -> tuple | str:
    """Return the parsed play fields, or the rejection reason if the line is not a valid play."""
    if not line.startswith("[INFO]"):
        return "bad_prefix"
    if " " not in line:
        return "no_message"
    timestamp, *fields = line.partition(" ")[2].rstrip("|").split("|")
    if len(fields) < 2 or not fields[1].startswith("Play:Movie_"):
        return "not_a_play"
    if len(fields) != 3:
        return "field_count"
    raw_values = [
        field.replace(label, "")
        for field, label in zip(fields, ("User:", "Play:Movie_", "Dur:"))
    ]
    for value, reason in zip(raw_values, ("bad_user", "bad_movie", "bad_duration")):
        if not (re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63):
            return reason
    return *map(int, raw_values), timestamp


def generate_corrupted_lines(count: int) -> list[str]:
    rng = random.Random(5)
    fuzz_tokens = [
        "",
        "|",
        "||",
        " ",
        "+",
        "-",
        ".",
        "\t",
        "User:",
        "Dur:",
        "Play:Movie_",
        "9" * 18,
        "é",
        "٣",
    ]
    lines = ["[INFO]", "[INFO]|a|Play:Movie_1|2"]
    for _ in range(count):
        line = play_line(12, 34, 56, "t")
        for _ in range(rng.randint(0, 3)):
            offset = rng.randint(0, len(line))
            line = (
                line[:offset]
                + rng.choice(fuzz_tokens)
                + line[offset + rng.choice([0, 0, 1, 4, 5]) :]
            )
        lines.append(line)
    return lines


def test_parser_matches_reference_on_corrupted_lines(spark):
    lines = generate_corrupted_lines(5_000)
    lines_df = create_lines_df(spark, *lines)
    parsed = {row[0]: row[1:] for row in collect_rows(parse_plays(lines_df))}
    rejected = dict(collect_rows(rejected_lines(lines_df).drop("line")))
    assert not parsed.keys() & rejected.keys()
    assert len(set(rejected.values())) == 7
    assert parsed | rejected == {
        line_id: reference_parse_play(line)
        for line_id, line in enumerate(lines, start=1)
    }


def test_parser_tolerates_irregular_labels_signs_and_trailing_delimiters(spark):
    lines_df = create_lines_df(
        spark,
        f"[INFO][relay] {TIME}|7|Play:Movie_+08|-9|||",
        "[INFO] |User:User:7|Play:Movie_8|Dur:0",
    )
    assert collect_rows(parse_plays(lines_df)) == [
        (1, 7, 8, -9, TIME),
        (2, 7, 8, 0, ""),
    ]


def test_error_lines_are_not_rejected(spark):
    assert collect_rows(
        rejected_lines(create_lines_df(spark, "[ERROR]", "[ERROR]: x", ""))
    ) == [(3, "", "bad_prefix")]


def test_row_is_counted_in_every_failed_quality_check(spark):
    plays_df = create_plays_df(
        spark, *[(1, 1, -5, "soon")] * 3, (1, 2, 10, "soon"), (2, 1, 30, TIME)
    )
    assert collect_rows(profile_data_quality(plays_df)) == [
        ("bad_time", 4, 1, -5),
        ("negative_duration", 3, 1, -15),
        ("repeated", 2, 1, -10),
        ("same_start", 4, 1, -5),
        ("zero_duration", 0, 0, 0),
    ]

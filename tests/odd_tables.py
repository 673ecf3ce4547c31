"""Generate small archive tables with far more malformed data and skew than real ones.

All data here, including the corrupted text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import error_line, play_line
from watchmill.schemas import MOVIE_SCHEMA

SHARED_ACCOUNT = 999
FIRST_DAY = date(2025, 12, 28)

_LONG, _TEXT = pa.int64(), pa.string()
_TABLE_SCHEMAS = {
    "server_logs": {"line_id": _LONG, "file_date": pa.date32(), "line": _TEXT},
    "movies_csv": {"line_id": _LONG, "line": _TEXT},
    "play_history": {
        "user_id": _LONG,
        "movie_id": _LONG,
        "duration_watched": _LONG,
        "start_time": _TEXT,
    },
    "movies": dict.fromkeys(MOVIE_SCHEMA.names, _TEXT) | {"id": _LONG},
}

_USERS = [*range(1, 16), 0, -4, 2**63 - 1, -(2**63)]
_MOVIES = [*range(1, 22), 0, -7, 2**63 - 1]
_MINUTES = [0, -15, 1, 30, 30, 45, 90, 120, 9_999]
_GAP_SECONDS = [-600, 0, 1, 1, 300, 300, 1_199, 1_199, 1_200, 1_201, 5_000]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "N/A",
    "2025",
    "2025-12",
    "2025-12-30",
    "2025-1-5 10:00:00",
    "2025-12-30T10:00:00Z",
    "2025-12-30 7:43:25",
    "2025-12-30 25:00:00",
    "2025-02-30 10:00:00",
    "2025-12-30 10:00:00.250",
    " 2025-12-30 10:00:00",
    "1767088800",
    "30/12/2025 10:00:00",
    "0000-00-00 00:00:00",
    "1969-12-31 23:59:30",
    "2037-01-01 00:00:00",
    "２０２５",
    "😀",
]
_TITLES = [
    None,
    "Salt",
    " SALT ",
    "salt  mine",
    "Salt Mine",
    'The "End", Again',
    "Été",
    "E\u0301te\u0301",
    "映画",
    " ",
]
_GENRES = [
    None,
    "",
    "Drama",
    "Drama|Crime",
    "Drama|Drama",
    "Crime||Comedy|",
    " Drama",
    "drama",
    "ﬁlm|😀",
]
_PRICES = [
    None,
    "$7.99",
    "7.99",
    "$$4.5",
    " $ 12 ",
    "-$0.005",
    "$7.995",
    "1e1",
    ".5",
    "free",
    "$7,99",
    "€7.99",
]
_RELEASE_DATES = [
    None,
    "2020-05-01",
    "2025-07-20",
    "2025-10-05",
    "2025-02-30",
    "2025",
    "01/05/2020",
    "TBA",
]
_COUNTRIES = [
    None,
    "",
    "ES",
    "ES",
    "ES",
    " ES",
    "ES/MX",
    "Korea, South",
    "007",
    "a=b%20",
]
_MALFORMED_LOG_LINES = [
    "",
    "   ",
    "[INFO]",
    "[ERROR]",
    "[INFO] ",
    "[ERROR] ",
    "[ERROR]: x|Code:500",
    "[ERROR]] Code:Code:5,0",
    "[WARN] 503",
    "[ERROR] |Code:|",
    "[ERROR] x|Msg:Code:502",
    "[ERROR] x|User:1.0|User:2|Code: 503",
    "\ufffd~@",
]
_MALFORMED_CSV_LINES = [
    "",
    "  ",
    "id,title,genres,subscription_price,release_date,country",
    "1;a;b;c;d;e",
    "2,a,b,c,d",
    "2,a,b,c,d,e,",
    '3,"never closed,b,c,d,e',
    '3,a,b,c,d,"never closed',
    "M-4,a,b,c,d,e",
    " 4,a,b,c,d,e",
    "4.0,a,b,c,d,e",
    "9223372036854775808,a,b,c,d,e",
    "+005,#,,,,",
    ",,,,,",
    '"6","",Drama,,,ES',
]
_LINE_CORRUPTIONS = [
    ("[INFO]", "[INFO][relay]"),
    ("[INFO]", "[info]"),
    ("] ", "]  "),
    ("User:", ""),
    ("User:", "User:User:+0"),
    ("User:", "User:guest"),
    ("Dur:", "Dur: "),
    ("Dur:", "Dur:1."),
    ("Movie_", "Movie_x"),
    ("|Dur", "|Tv|Dur"),
    ("Play:", "Preview:"),
    ("Code:", "code:"),
    ("|Code", "|Msg:gateway 7 said 503|Code"),
]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all four tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write tables with a hot account (a third of all sessions), a heavily duplicated row and boundary-value gaps."""
    rng = random.Random(seed)
    history = [
        (*play, _format_noisy_timestamp(rng, start))
        for *play, start in _generate_session_plays(rng, date(2024, 12, 1), 335, 250)
    ]
    history += rng.sample(history, 30) + [(3, 1, 30, "2025-08-30 20:00:00")] * 150
    rng.shuffle(history)
    csv_lines = [_csv_line(movie) for movie in _movies(rng)] + _MALFORMED_CSV_LINES
    rng.shuffle(csv_lines)
    return write_tables(
        output_dir,
        server_logs=[
            (7 * index, *log_row)
            for index, log_row in enumerate(_generate_log_lines(rng))
        ],
        movies_csv=list(enumerate(csv_lines)),
        play_history=history,
        movies=_movies(rng),
    )


def _generate_session_plays(
    rng: random.Random, start_date: date, days: int, session_count: int
):
    """Yield (user, movie, minutes, start) tuples. Viewers often continue with the next movie in ``_MOVIES``."""
    midnight = datetime.combine(start_date, datetime.min.time())
    for _ in range(session_count):
        user = SHARED_ACCOUNT if rng.random() < 1 / 3 else rng.choice(_USERS)
        start = midnight + timedelta(minutes=rng.randrange(days * 1_440))
        movie_index = rng.randrange(len(_MOVIES))
        for _ in range(rng.randint(1, 6)):
            minutes = rng.choice(_MINUTES)
            yield user, _MOVIES[movie_index % len(_MOVIES)], minutes, start
            start += timedelta(
                minutes=min(minutes, 120), seconds=rng.choice(_GAP_SECONDS)
            )
            movie_index += rng.choice(
                [0, 1, rng.randrange(24), rng.randrange(24), rng.randrange(24)]
            )


def _format_noisy_timestamp(rng: random.Random, timestamp: datetime) -> str:
    return rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.08 else str(timestamp)


def _generate_log_lines(rng: random.Random) -> list[tuple[date, str]]:
    events = []
    for *play, start in _generate_session_plays(rng, FIRST_DAY, 8, 150):
        events.append(
            (
                start,
                play_line(*play, _format_noisy_timestamp(rng, start))
                + rng.choice(["", "", "", "|", "|||"]),
            )
        )
        for _ in range(rng.choice([0, 0, 1, 4])):
            event_time = start + timedelta(
                seconds=rng.choice([-1, 0, 60, 120, 121, 1_799, 1_800])
            )
            events.append(
                (
                    event_time,
                    error_line(
                        play[0],
                        rng.choice([500, 502, 503, 503]),
                        _format_noisy_timestamp(rng, event_time),
                    ),
                )
            )
    log_rows = []
    for event_time, line in events + rng.sample(events, 40):
        corruption = rng.choice(_LINE_CORRUPTIONS) if rng.random() < 0.25 else ("", "")
        log_rows.append(
            (
                event_time.date() + timedelta(rng.choice([0] * 12 + [1, 1, 2, 6, -1])),
                line.replace(*corruption),
            )
        )
    log_rows += [(FIRST_DAY, line) for line in _MALFORMED_LOG_LINES]
    log_rows += [(FIRST_DAY, play_line(3, 1, 30, f"{FIRST_DAY} 23:59:30"))] * 150
    return sorted(log_rows, key=lambda log_row: log_row[0])


def _movies(rng: random.Random) -> list[tuple]:
    ids = [
        *rng.sample(_MOVIES, 20),
        *rng.choices(_MOVIES, k=10),
        *range(100, 120),
        None,
        None,
    ]
    movies = [
        (id_, *map(rng.choice, (_TITLES, _GENRES, _PRICES, _RELEASE_DATES, _COUNTRIES)))
        for id_ in ids
    ]
    return [*movies, *rng.sample(movies, 5), (None,) * 6]


def _csv_line(movie: tuple) -> str:
    fields = [
        "" if value is None else str(value).replace('"', '\\"') for value in movie
    ]
    return ",".join(f'"{field}"' if "," in field else field for field in fields)

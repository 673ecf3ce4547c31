"""Tests for parsing, cleaning and upserting the catalogue. The malformed lines are synthetic."""

from decimal import Decimal

import pytest

from tests.support import (
    SimulatedCrash,
    create_lines_df,
    create_movies_df,
    collect_rows,
)
from watchmill.jobs.catalogue_update import upsert_export
from watchmill.operators import catalogue
from watchmill.sources.catalogue_csv import (
    HEADER,
    get_malformed_lines,
    parse_catalogue,
    read_catalogue,
)
from watchmill.sources.folders import Folder
from watchmill.sources.snapshots import SnapshotTable

VALID_RECORDS = {
    '1,"Salt, \\"Fine\\"",a|b,$1, x ,ES': (1, 'Salt, "Fine"', "a|b", "$1", " x ", "ES"),
    ",,,,,": (None,) * 6,
    '"+02","",#,null,\\N, ': (2, None, "#", "null", "\\N", " "),
    '3,a,b,c,d,"never, closed': (3, "a", "b", "c", "d", "never, closed"),
    '4,a,b,c,d,"': (4, "a", "b", "c", "d", None),
    '5,"' + "x," * 50_000 + '",,,,': (5, "x," * 50_000, None, None, None, None),
}
MALFORMED_RECORDS = {
    "1,a,b,c,d": "too_few_fields",
    "1;a;b;c;d;e": "too_few_fields",
    '1,"a,b,c,d,e,f,g': "too_few_fields",
    "\t": "too_few_fields",
    "1,a,b,c,d,e,": "too_many_fields",
    "x,a,b,c,d,e,f": "too_many_fields",
    "1,a,b,c,d,e" * 10_000: "too_many_fields",
    " 1,a,b,c,d,e": "bad_id",
    "1.0,a,b,c,d,e": "bad_id",
    "#1,a,b,c,d,e": "bad_id",
    "9223372036854775808,a,b,c,d,e": "bad_id",
}


def test_every_line_is_parsed_rejected_or_skipped(spark):
    lines_df = create_lines_df(
        spark, *VALID_RECORDS, HEADER, "", "  ", *MALFORMED_RECORDS, HEADER
    )
    assert [row[1:] for row in collect_rows(parse_catalogue(lines_df))] == list(
        VALID_RECORDS.values()
    )
    assert (
        dict(collect_rows(get_malformed_lines(lines_df).drop("line_id")))
        == MALFORMED_RECORDS
    )


def test_record_count_is_unaffected_by_column_pruning(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        "\n".join([HEADER, *VALID_RECORDS, *MALFORMED_RECORDS])
    )
    movies_df = read_catalogue(spark, str(tmp_path))
    assert (
        movies_df.count()
        == len(movies_df.select("title").collect())
        == len(movies_df.collect())
        == len(VALID_RECORDS)
    )


def test_cleaning_changes_only_prices_and_missing_genres(spark):
    movies_df = create_movies_df(
        spark, (1, None, None, "$7.995"), (None, " a ", "", "free")
    )
    assert collect_rows(catalogue.clean_catalogue(movies_df)) == [
        (None, " a ", "", None, None, None),
        (1, None, "-Unknown-", 7.995, None, None),
    ]


def test_duplicate_detection_compares_prices_numerically(spark):
    movies_df = create_movies_df(
        spark,
        (1, "a", None, "$7.99"),
        (1, "a", None, "7.990"),
        (2, "b"),
        (2, "B"),
        (None, "c"),
        (None, "d"),
    )
    assert collect_rows(catalogue.profile_duplicates(movies_df)) == [(6, 5, 1, 1)]


def test_exact_sum_has_no_floating_point_drift(spark):
    totals = catalogue.sum_prices(
        create_movies_df(spark, *[(1, "a", None, "$0.10")] * 3)
    ).first()
    assert totals.exact_sum == Decimal("0.30")
    assert totals.float_sum != 0.3


class TestUpsert:
    MERGED = [
        (1, "same", "unchanged"),
        (2, None, "updated"),
        (3, "least", "retained"),
        (4, "new", "inserted"),
    ]

    @pytest.fixture
    def stored(self, spark, tmp_path):
        table = SnapshotTable(spark, str(tmp_path / "movies"))
        table.publish(
            create_movies_df(
                spark,
                (1, "same"),
                (2, "old"),
                (3, None),
                (3, "more"),
                (3, "least"),
                (None, "stray"),
            )
        )
        return table

    @pytest.fixture
    def set_aside(self, spark, tmp_path):
        return SnapshotTable(spark, str(tmp_path / "no_id"))

    @pytest.fixture
    def export(self, spark):
        return parse_catalogue(
            create_lines_df(
                spark, "1,same,,,,", "2,early,,,,", "2,,,,,", "4,new,,,,", ",lost,,,,"
            )
        )

    def test_merges_and_quarantines_rows_with_null_id(self, stored, export, set_aside):
        assert (
            collect_rows(
                upsert_export(stored, export, set_aside).select("id", "title", "action")
            )
            == self.MERGED
        )
        assert collect_rows(set_aside.read().select("title", "origin")) == [
            ("lost", "export"),
            ("stray", "stored"),
        ]

    def test_upsert_is_idempotent(self, stored, export, set_aside):
        first_result = collect_rows(
            upsert_export(stored, export, set_aside).drop("action")
        )
        assert (
            collect_rows(upsert_export(stored, export, set_aside).drop("action"))
            == first_result
        )

    def test_crash_before_commit_keeps_previous_snapshot(
        self, stored, export, set_aside, monkeypatch
    ):
        previous_rows = collect_rows(stored.read())
        original_mark = Folder.mark

        def crash_before_commit(folder, state):
            if "/movies/" in folder.path:
                raise SimulatedCrash
            original_mark(folder, state)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "mark", crash_before_commit)
            upsert_export(stored, export, set_aside)
        assert collect_rows(stored.read()) == previous_rows
        assert (
            collect_rows(
                upsert_export(stored, export, set_aside).select("id", "title", "action")
            )
            == self.MERGED
        )

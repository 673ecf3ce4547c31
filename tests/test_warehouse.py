"""Tests the warehouse partition layout, and that loads, refreshes and compaction never lose or duplicate rows."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.support import (
    SimulatedCrash,
    list_data_files,
    create_df,
    create_movies_df,
    get_physical_plan,
    create_plays_df,
    collect_rows,
    run_sql,
)
from watchmill.jobs.warehouse_loading import MONTHLY_WAREHOUSE_SCHEMA, refresh_year
from watchmill.operators.audience import get_active_accounts
from watchmill.operators.enrichment import enrich_plays, with_year
from watchmill.plans.common_sql import WAREHOUSE
from watchmill.plans.warehouse import warehouse_compaction
from watchmill.schemas import WAREHOUSE_SCHEMA
from watchmill.sources.erasure import ErasableWarehouse, IncompleteErasureError
from watchmill.sources.folders import Folder, WorkDirectory
from watchmill.sources.partitioned import PartitionedTable, RowCountMismatchError
from watchmill.sources.warehouse import InvalidCountryPartitionError, Warehouse

COUNTRIES = ["ES", "ES/MX", "007", None]


@pytest.fixture(scope="module")
def rows(spark):
    """Return three enriched plays per country: one in 2024, one in 2025 and one with a null year."""
    movies_df = create_movies_df(
        spark,
        *(
            (movie_id, "title", None, "$1", None, country)
            for movie_id, country in enumerate(COUNTRIES)
        ),
    )
    timestamps = ["2024-12-31 23:59:59", "2025-01-01", "N/A"]
    plays_df = create_plays_df(
        spark,
        *(
            (1, movie_id, 10, ts)
            for movie_id in range(len(COUNTRIES))
            for ts in timestamps
        ),
    )
    return enrich_plays(with_year(plays_df), movies_df).select(*WAREHOUSE_SCHEMA.names)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def crash_before_mark(patch, crash_state):
    original_mark = Folder.mark

    def mark_or_crash(folder, state):
        if state == crash_state:
            raise SimulatedCrash
        original_mark(folder, state)

    patch.setattr(Folder, "mark", mark_or_crash)


def test_full_build_overwrites_existing_data_and_round_trips(warehouse, rows, tmp_path):
    warehouse.add_delivery("earlier", rows.withColumn("year", lit(1999)))
    warehouse.replace(rows)
    assert collect_rows(warehouse.read()) == collect_rows(rows)
    assert Path("year=2025/country=ES") in {
        path.parent for path in list_data_files(tmp_path)
    }
    assert len(list_data_files(tmp_path)) == 12
    assert warehouse.loaded_deliveries() == []


@pytest.mark.parametrize(
    "country", ["x" * 300, "é" * 124, "/" * 83, "__HIVE_DEFAULT_PARTITION__"], ids=len
)
def test_invalid_country_partition_is_rejected_before_overwrite(
    spark, warehouse, country
):
    movies_df = create_movies_df(
        spark,
        (1, "a", None, None, None, "/" * 82 + "x"),
        (2, "b", None, None, None, country),
    )
    plays_df = create_plays_df(
        spark, (1, 1, 10, "2025-01-01"), (1, 2, 10, "2025-01-01")
    )
    enriched_df = enrich_plays(with_year(plays_df), movies_df).select(
        *WAREHOUSE_SCHEMA.names
    )
    warehouse.replace(enriched_df.filter("id = 1"), movies_df)
    with pytest.raises(InvalidCountryPartitionError, match="movie 2"):
        warehouse.replace(enriched_df)
    with pytest.raises(InvalidCountryPartitionError, match="movie 2"):
        refresh_year(warehouse, 2025, plays_df, movies_df)
    assert collect_rows(warehouse.read()) == collect_rows(enriched_df.filter("id = 1"))


def test_reading_one_partition_prunes_the_others(warehouse, rows, tmp_path):
    warehouse.replace(rows)
    for path in list_data_files(tmp_path):
        if path.parent != Path("year=2025/country=ES"):
            (tmp_path / path).write_text("made unreadable for this test")
    partition_df = warehouse.read_folder(2025, "ES")
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(partition_df)
    assert collect_rows(partition_df) == collect_rows(
        rows.filter("year = 2025 AND country = 'ES'")
    )
    assert (
        collect_rows(warehouse.read_folder(2025, "es"))
        == collect_rows(warehouse.read_folder(1999, "ES"))
        == []
    )


def test_refresh_drops_stale_partitions_and_preserves_other_years(
    warehouse, rows, tmp_path
):
    warehouse.replace(rows)
    other_year_files = {
        path for path in list_data_files(tmp_path) if path.parts[0] != "year=2025"
    }
    warehouse.replace_year(2025, rows.filter("country = 'ES'"))
    assert collect_rows(warehouse.read()) == collect_rows(
        rows.filter("year IS DISTINCT FROM 2025 OR country = 'ES'")
    )
    warehouse.replace_year(2025, rows.limit(0))
    assert list_data_files(tmp_path) == other_year_files


class TestDeliveries:
    def test_load_is_idempotent_per_delivery_name(self, warehouse, rows):
        assert [warehouse.add_delivery(name, rows) for name in "aba"] == [
            True,
            True,
            False,
        ]
        assert collect_rows(warehouse.read()) == collect_rows(rows.union(rows))
        assert warehouse.loaded_deliveries() == ["a", "b"]

    @pytest.mark.parametrize("name", ["", "..", "2025/11"])
    def test_name_must_be_single_path_segment(self, warehouse, rows, name):
        with pytest.raises(ValueError, match="delivery"):
            warehouse.add_delivery(name, rows)

    @pytest.mark.parametrize("state", ["STAGED", "LOADED"])
    def test_interrupted_load_completes_on_retry(
        self, warehouse, rows, monkeypatch, state
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_mark(patch, state)
            warehouse.add_delivery("a", rows)
        assert warehouse.add_delivery("a", rows)
        assert collect_rows(warehouse.read()) == collect_rows(rows)

    @pytest.mark.parametrize("refresh_meanwhile", [False, True])
    def test_crash_between_partition_moves_creates_no_duplicates(
        self, warehouse, rows, monkeypatch, refresh_meanwhile
    ):
        original_move = Folder.move_data_into

        def move_one_year_then_crash(source, target):
            original_move(source / "year=2024", target / "year=2024")
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "move_data_into", move_one_year_then_crash)
            warehouse.add_delivery("a", rows)
        if refresh_meanwhile:
            warehouse.replace_year(2025, rows)
        warehouse.add_delivery("a", rows)
        assert collect_rows(warehouse.read()) == collect_rows(rows)


class TestCompaction:
    @pytest.fixture
    def stored(self, warehouse, rows):
        """Load the warehouse so that each 2025 partition has two files, and return all its rows."""
        warehouse.add_delivery("a", rows)
        warehouse.add_delivery("b", rows.filter("year = 2025"))
        return collect_rows(warehouse.read())

    def test_only_fragmented_partitions_are_rewritten(
        self, warehouse, stored, tmp_path
    ):
        unfragmented_files = {
            path for path in list_data_files(tmp_path) if path.parts[0] != "year=2025"
        }
        warehouse.compact()
        assert collect_rows(warehouse.read()) == stored
        assert unfragmented_files < list_data_files(tmp_path)
        assert len(list(tmp_path.rglob("*.parquet"))) == 12

    def test_large_partition_of_identical_rows_keeps_multiple_files(
        self, warehouse, rows, tmp_path
    ):
        duplicates_df = rows.limit(1).withColumn(
            "n", explode(sequence(lit(1), lit(400)))
        )
        duplicates_df.repartition(20).drop("n").write.mode("append").partitionBy(
            "year", "country"
        ).parquet(str(tmp_path))
        warehouse.compact(rows_per_file=100)
        assert warehouse.read().count() == 400
        assert 1 < len(list_data_files(tmp_path)) <= 4

    def test_row_count_mismatch_preserves_original_files(
        self, warehouse, stored, tmp_path, monkeypatch
    ):
        original_files = list_data_files(tmp_path)
        with monkeypatch.context() as patch, pytest.raises(RowCountMismatchError):
            patch.setattr(PartitionedTable, "_row_counts", lambda table, df: {})
            warehouse.compact()
        assert list_data_files(tmp_path) == original_files
        assert collect_rows(warehouse.read()) == stored

    def test_crash_after_partition_delete_loses_no_rows(
        self, warehouse, rows, stored, tmp_path, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_mark(patch, "APPLIED")
            warehouse.compact()
        shutil.rmtree(tmp_path / "year=2025/country=ES")
        assert collect_rows(warehouse.read()) == stored
        assert warehouse.read_folder(2025, "ES").count() == 2

        warehouse.add_delivery("c", rows.filter("country = 'ES'"))
        assert (
            warehouse.read().count()
            == rows.sparkSession.read.parquet(str(tmp_path)).count()
            == len(stored) + 3
        )

    def test_extra_columns_are_preserved_when_schema_is_inferred(
        self, spark, rows, tmp_path
    ):
        for month in ("2025-01", "2025-02"):
            monthly_warehouse = Warehouse(
                spark, str(tmp_path), MONTHLY_WAREHOUSE_SCHEMA
            )
            monthly_warehouse.add_delivery(
                month, rows.withColumn("load_month", lit(month))
            )
        original_rows = collect_rows(monthly_warehouse.read())
        Warehouse.as_stored(spark, str(tmp_path)).compact()
        assert collect_rows(monthly_warehouse.read()) == original_rows

    def test_compaction_query_leaves_one_file_per_partition(self, spark, odd_tables):
        partition_stats = collect_rows(warehouse_compaction(spark, odd_tables))
        totals_sql = 'SELECT "year", country, count(*), sum(duration_watched)::BIGINT FROM warehouse GROUP BY ALL'
        assert [row[:4] for row in partition_stats] == collect_rows(
            run_sql(f"WITH {WAREHOUSE} {totals_sql}", odd_tables)
        )
        assert {files_after for *_, files_after in partition_stats} == {1}
        assert max(files_before for *_, files_before, _ in partition_stats) > 1


class TestErasure:
    @pytest.fixture
    def staying(self, spark):
        return create_df(spark, "user_id bigint", [(1,), (3,)])

    @pytest.fixture
    def warehouse(self, spark, rows, tmp_path):
        """Return a warehouse with only user 1 in 2025, only user 2 in the null year, and both in 2024."""
        inactive_df = rows.filter("year IS DISTINCT FROM 2025").withColumn(
            "user_id", lit(2).cast("bigint")
        )
        warehouse = ErasableWarehouse(Folder(spark, str(tmp_path)))
        warehouse.replace(
            rows.filter("year IS NOT NULL").union(inactive_df).union(inactive_df)
        )
        return warehouse

    @staticmethod
    def users_in_any_file(root: Path) -> set[int]:
        return {
            user_id
            for path in root.rglob("*.parquet")
            for user_id in pq.ParquetFile(path).read()[0].to_pylist()
        }

    def test_only_partitions_with_erased_rows_change(
        self, warehouse, rows, staying, tmp_path
    ):
        root = Path(warehouse.folder.path)
        unaffected_files = {
            path for path in list_data_files(root) if path.parts[0] == "year=2025"
        }
        erasure_stats_df = warehouse.erase_all_but(staying).drop("country")
        assert (
            collect_rows(erasure_stats_df)
            == [(None, 2, 1)] * 4 + [(2024, 2, 1)] * 4 + [(2025, 0, 0)] * 4
        )
        assert collect_rows(warehouse.read()) == collect_rows(
            rows.filter("year IS NOT NULL")
        )
        assert unaffected_files < (
            files := list_data_files(root)
        ) and self.users_in_any_file(tmp_path) == {1}
        assert (
            warehouse.erase_all_but(staying).filter("erased_rows > 0").isEmpty()
            and list_data_files(root) == files
        )

    def test_crash_recovery_keeps_retained_rows_and_purges_erased_rows(
        self, warehouse, rows, staying, tmp_path, monkeypatch
    ):
        retained_rows = collect_rows(rows.filter("year IS NOT NULL"))
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_mark(patch, "STAGED")
            warehouse.add_delivery("a", warehouse.read())
        for state in ("VERIFIED", "APPLIED"):
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                crash_before_mark(patch, state)
                warehouse.erase_all_but(staying)
            assert collect_rows(warehouse.read().filter("user_id = 1")) == retained_rows
        warehouse.erase_all_but(staying)
        assert collect_rows(
            warehouse.read()
        ) == retained_rows and self.users_in_any_file(tmp_path) == {1}

    def test_raises_if_erased_rows_are_still_readable(
        self, warehouse, staying, monkeypatch
    ):
        monkeypatch.setattr(
            WorkDirectory, "discard_files", lambda folder, predicate: None
        )
        with pytest.raises(IncompleteErasureError, match="8 rows"):
            warehouse.erase_all_but(staying)

    def test_account_is_active_with_any_logged_play_or_recent_valid_timestamp(
        self, spark
    ):
        timestamps = [
            "2025-01-31 23:59:59",
            "2025-02-01 00:00:00",
            "2025-02-30 10:00:00",
            "2025-03",
            "2037-01-01 00:00:00",
        ]
        archived_df = create_plays_df(
            spark, *((user_id, 8, 5, ts) for user_id, ts in enumerate(timestamps))
        )
        active_df = get_active_accounts(
            create_plays_df(spark, (9, 8, 5, "N/A"), (1, 8, 5, "")),
            archived_df,
            date(2025, 2, 1),
        )
        assert collect_rows(active_df) == [(1,), (4,), (9,)]

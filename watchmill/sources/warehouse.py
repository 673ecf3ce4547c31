"""The warehouse table: enriched plays stored as Parquet, partitioned by year, then country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, regexp_count
from pyspark.sql.types import StructType

from watchmill.schemas import WAREHOUSE_PARTITION_COLUMNS, WAREHOUSE_SCHEMA
from watchmill.sources.folders import Folder
from watchmill.sources.partitioned import PartitionedTable, write_balanced_partitions

# Spark's partition directory naming: the characters it percent-encodes as three bytes, and its null placeholder.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_NAME_BYTES = 255


class InvalidCountryPartitionError(ValueError):
    """Raised when a country is invalid in a partition directory name or would not round-trip through one."""


def _validate_country_partitions(df: DataFrame, movies_df: DataFrame | None) -> None:
    """Validate the countries in ``df``, skipping the scan if its much smaller source catalogue has no invalid ones."""
    country = col("country")
    name_bytes = (
        len("country=")
        + octet_length(country)
        + 2 * regexp_count(country, lit(_ESCAPED_CHARS_PATTERN))
    )
    is_invalid = (
        (name_bytes > _MAX_NAME_BYTES)
        | (country == _NULL_PARTITION)
        | country.contains("\0")
    )
    if movies_df is not None and not movies_df.filter(is_invalid).count():
        return
    if bad_row := df.filter(is_invalid).first():
        raise InvalidCountryPartitionError(
            f"The country of movie {bad_row.id} cannot name a folder: {bad_row.country[:80]!r}"
        )


class Warehouse(PartitionedTable):
    """The enriched plays table. ``schema`` may prepend extra columns. Rows with a null year or country are kept."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = WAREHOUSE_SCHEMA
    ):
        super().__init__(spark, path, schema, WAREHOUSE_PARTITION_COLUMNS)

    @classmethod
    def as_stored(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open an existing warehouse with the merged schema of all its files, so that rewrites lose no columns."""
        cls(spark, path).recover()
        merged_schema = spark.read.option("mergeSchema", True).parquet(path).schema
        extra_fields = [
            field for field in merged_schema if field.name not in WAREHOUSE_SCHEMA.names
        ]
        return cls(spark, path, StructType([*extra_fields, *WAREHOUSE_SCHEMA]))

    def read_folder(self, year: int, country: str) -> DataFrame:
        """Read one year and country partition without listing other years or opening other countries' files."""
        year_dir = self._year_folder(year)
        if year_dir.exists():
            df = (
                self._spark.read.schema(self._schema)
                .option("basePath", self._root.path)
                .parquet(year_dir.path)
            )
        else:
            df = self._spark.createDataFrame([], self._schema)
        return self._with_safety_copies(df).filter(
            (col("year") == year) & (col("country") == country)
        )

    def replace(self, df: DataFrame, movies_df: DataFrame | None = None) -> None:
        """Overwrite the warehouse with ``df``, or raise ``InvalidCountryPartitionError`` and leave it unchanged.

        Pass the catalogue used to enrich ``df`` as ``movies_df`` to avoid scanning ``df`` during validation.
        """
        _validate_country_partitions(df, movies_df)
        super().replace(df)

    def replace_year(
        self, year: int, df: DataFrame, movies_df: DataFrame | None = None
    ) -> None:
        """Like ``replace``, but limited to the rows and partitions of ``year``. Other years are left untouched."""
        year_df = (
            df.filter(col("year") == year).select(*self._schema.names).drop("year")
        )
        _validate_country_partitions(year_df, movies_df)
        self.recover()
        write_balanced_partitions(
            year_df, self._year_folder(year), ["country"], "overwrite"
        )

    def _year_folder(self, year: int) -> Folder:
        return self._root / f"year={year:d}"

"""Readers for the landed tables.

Every table is one Parquet dataset named ``{name}.parquet`` under a base
folder.  Readers return lazy DataFrames, so Catalyst prunes columns (the
``content`` bytes of ``landed_files`` are never read unless asked for) and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import run_folder, ship_package

TABLE_NAMES = (
    "municipalities",
    "sheet_rows",
    "landed_files",
    "delivered_files",
    "report_envelopes",
    "upload_requests",
    "portal_pages",
    "title_templates",
    "glossary",
    "api_requests",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy DataFrame over ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on one executor's disk,
    and Spark knows the table's true size when it plans joins.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names directly below a folder, in text order; none if it doesn't exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in store.listStatus(place)) if store.exists(place) else []


def as_instant(c: Column | str) -> Column:
    """Read a zone-less timestamp as a UTC instant.

    The landed tables store wall-clock UTC times without a zone
    (``timestamp_ntz``).  The conversion goes through the session zone so the
    instant is right whatever ``spark.sql.session.timeZone`` is.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col).cast("timestamp")


class Tables:
    """Named access to the landed tables of one base folder.

    Every job starts here, so this is where the package goes to the executors.
    """

    def __init__(self, spark: SparkSession, base: str):
        ship_package(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def file_times(self) -> DataFrame:
        """``path, modification_time`` of every landed file, without content."""
        return read_table(self.spark, self.base, "landed_files").select(
            "path", as_instant("modification_time").alias("modification_time")
        )


class SubsetTables:
    """The tables an ingest job reads, restricted to some landed files.

    The sheet rows of these files are cut out of the big table once and stored;
    ``files`` has ``path`` and ``modification_time``, an instant.
    """

    def __init__(self, full: Tables, files: DataFrame):
        self.municipalities = full.municipalities
        self._files = stored(files.select("path", "modification_time"), "files")
        self.sheet_rows = stored(full.sheet_rows.join(self._files.select("path"), "path", "left_semi"), "sheet-rows")

    def file_times(self) -> DataFrame:
        return self._files

"""Declared-schema scans of the source tables.

Sources are read with their declared ``StructType`` so that a drifting file
schema fails loudly instead of silently changing types.  Day bounds are applied
to the ``ds`` text column, which Spark pushes into the Parquet scan (and turns
into partition pruning when the table is laid out by ``ds``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift.schemas import DAY_PARTITIONED, SOURCES


def source_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder, on any file system."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(source_path(root, name))


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A stored Parquet table, or None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_since(df: DataFrame, since: str | None, ds: str = "ds") -> DataFrame:
    """Keep rows whose ``ds`` day text is on or after ``since``.

    ``ds`` is ``yyyy-MM-dd`` text, so text order is day order and the filter
    stays a plain pushed-down comparison on the stored column.
    """
    if since is None:
        return df
    return df.where(F.col(ds) >= F.lit(since))


@dataclass
class Sources:
    """The source tables of one study, read lazily from a folder.

    Each table is read at most once per ``Sources`` object, so a plan that
    uses a table several times shares one scan node and Spark can reuse its
    exchanges.  With ``before`` (a day as text) the study knows only what had
    arrived by then: rows of earlier days, and lifts entered earlier.
    """

    spark: SparkSession
    root: str
    before: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            rows = read_source(self.spark, self.root, name)
            if self.before is not None and name in DAY_PARTITIONED:
                rows = rows.where(F.col("ds") < F.lit(self.before))
            elif self.before is not None and name == "lifts":
                rows = rows.where(F.col("entered_at") < F.to_timestamp_ntz(F.lit(self.before)))
            self._cache[name] = rows
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> Sources:
        """These sources with some tables replaced by the given rows."""
        return Sources(self.spark, self.root, self.before, self._cache | tables)

    def since(self, name: str, day: str | None) -> DataFrame:
        return scan_since(self.table(name), day)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return self.table(name)
        raise AttributeError(name)


def is_exactly(column: str | Column, value: str) -> Column:
    """Null-safe exact text match: a null never matches."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col == F.lit(value), F.lit(False))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV with a header and a declared schema (no type inference)."""
    return spark.read.schema(schema).option("header", True).csv(path)


def query_tables(
    spark: SparkSession, text: str, tables: dict[str, DataFrame], **params
) -> DataFrame:
    """Run a SQL query over named DataFrames with bound parameters.

    Each DataFrame is passed to ``spark.sql`` as a named argument and referred
    to in ``text`` as ``{name}``; scalar ``params`` bind to ``:name`` markers, so
    dates and bounds are never spliced into the text.
    """
    return spark.sql(text, args=params or None, **tables)

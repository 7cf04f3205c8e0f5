"""Raw report tables, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import schemas as S
from admart.operators.incremental import LOAD_DATE


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(target).isDirectory()


class RawReports:
    """The raw layer: one Parquet table per report plus the control tables.

    ``root`` holds ``<table>.parquet`` (a file or a folder of files, e.g. a
    table partitioned by load date); ``paths`` overrides single tables.
    Every read applies the table's explicit schema, so a missing column
    reads as NULL and nothing is inferred.
    """

    def __init__(self, spark: SparkSession, root: str,
                 paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """The table as a (lazy) DataFrame; resolved once per reader."""
        if name not in self._tables:
            schema = S.SCHEMAS[name]
            # A table partitioned by load date also exposes the partition
            # column; the fixed schema's columns are returned, in order, and
            # the load time notes that its date can prune folders.
            df = self.spark.read.schema(schema).parquet(self.path(name))
            columns = [F.col(c).alias(c, metadata={LOAD_DATE: True}) if c == S.LOAD_TS and LOAD_DATE in df.columns
                       else F.col(c) for c in schema.names]
            self._tables[name] = df.select(*columns)
        return self._tables[name]

    def with_table(self, name: str, path: str) -> "RawReports":
        """A copy that reads ``name`` from another path."""
        return RawReports(self.spark, self.root, {**self.paths, name: path})

    @property
    def accounts(self) -> DataFrame:
        return self.table(S.ACCOUNTS)

    @property
    def catalog(self) -> DataFrame:
        return self.table(S.CATALOG)

    @property
    def fields(self) -> DataFrame:
        return self.table(S.FIELDS)

    @property
    def campaign(self) -> DataFrame:
        return self.table(S.CAMPAIGN)

    @property
    def adgroup(self) -> DataFrame:
        return self.table(S.ADGROUP)

    @property
    def ad(self) -> DataFrame:
        return self.table(S.AD)

    @property
    def budget(self) -> DataFrame:
        return self.table(S.BUDGET)

    @property
    def keywords(self) -> DataFrame:
        return self.table(S.KEYWORDS)

    @property
    def search(self) -> DataFrame:
        return self.table(S.SEARCH)

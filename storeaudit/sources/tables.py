"""Reading the store's tables from a root folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storeaudit import schemas
from storeaudit.session import configure


class MissingColumnError(ValueError):
    """A table file lacks a column of its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Read Parquet with an explicit schema.

    With ``check`` the file's own schema (footer metadata only, no data scan) must
    hold every declared column; otherwise Spark would quietly fill it with NULLs.
    """
    if check:
        present = {f.name for f in spark.read.parquet(path).schema.fields}
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise MissingColumnError(f"{path} lacks columns {missing}")
    return spark.read.schema(schema).parquet(path)


class Store:
    """The tables of one store snapshot under ``root`` (``<root>/<table>.parquet``).

    Each table is read lazily with its explicit schema, so a job only scans what it
    uses and Catalyst prunes columns and pushes filters into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, check: bool = True):
        self.spark = configure(spark)
        self.root = root
        self.check = check

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.root, name), schemas.TABLES[name], self.check)

    @cached_property
    def cell_rows(self) -> DataFrame:
        return self.table("cell_rows")

    @cached_property
    def entity_rows(self) -> DataFrame:
        return self.table("entity_rows")

    @cached_property
    def link_rows(self) -> DataFrame:
        return self.table("link_rows")

    @cached_property
    def dav_nodes(self) -> DataFrame:
        return self.table("dav_nodes")

    @cached_property
    def index_docs(self) -> DataFrame:
        return self.table("index_docs")

    @cached_property
    def blob_files(self) -> DataFrame:
        return self.table("blob_files")

    @cached_property
    def backup_manifest(self) -> DataFrame:
        return self.table("backup_manifest")

    @cached_property
    def delete_queue(self) -> DataFrame:
        return self.table("delete_queue")

    @cached_property
    def snapshot_files(self) -> DataFrame:
        return self.table("snapshot_files")

    @cached_property
    def gc_samples(self) -> DataFrame:
        return self.table("gc_samples")

    @cached_property
    def bulk_results(self) -> DataFrame:
        return self.table("bulk_results")

    @cached_property
    def store_catalog(self) -> DataFrame:
        return self.table("store_catalog")

    def master(self) -> dict[str, DataFrame]:
        """The four master tables by family."""
        return {"cell": self.cell_rows, "entity": self.entity_rows,
                "link": self.link_rows, "dav": self.dav_nodes}

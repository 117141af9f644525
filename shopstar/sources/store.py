"""Writing result tables: namespaces, versioned folders and catalog entries.

Every stored table lives in a folder of its own per run,
``<root>/<namespace>/<table>/run=<id>``, and the catalog entry
``<namespace>.<table>`` is pointed at the newest complete write. A rerun
therefore replaces what readers see without deleting anything: the catalog
entry is external, so re-pointing it leaves old files in place, and a failed
write never becomes visible because the entry moves only after the write
commits. Reading the written folder back also cuts the plan's lineage, so a
lost executor recomputes from the stored table and not from the raw sources.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstar.session import new_run_id, work_root

SOURCE = "source"
STAGING = "staging"
WAREHOUSE = "warehouse"
REPORTS = "reports"
LAYERS = (SOURCE, STAGING, WAREHOUSE)
#: Stored tables take about a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back: computed
    once however often it is read, and reread after a lost executor."""
    path = f"{work_root(df.sparkSession)}/intermediate/{name}/run={new_run_id()}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class TableStore:
    """Stores tables under ``root`` and registers them in the catalog."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)
    prefix: str = ""  # optional prefix for the namespace names

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def create_namespaces(self, layers: tuple[str, ...] = LAYERS) -> None:
        for layer in layers:
            location = f"{self.root.rstrip('/')}/{layer}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` LOCATION '{location}'")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}/run={self.run_id}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as Parquet, register it and return the stored copy."""
        path = self.path(layer, name)
        writer = df.write.mode("errorifexists").format("parquet").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.register(layer, name, path)
        return self.spark.read.parquet(path)

    def create_table(self, layer: str, name: str, schema: StructType) -> None:
        """Declare an empty typed table unless the catalog already has it."""
        if self.spark.catalog.tableExists(f"{self.namespace(layer)}.{name}"):
            return
        self.create_namespaces((layer,))
        path = f"{self.root.rstrip('/')}/{layer}/{name}/empty"
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        self.spark.catalog.createTable(f"{self.namespace(layer)}.{name}", path=path, source="parquet")

    def register(self, layer: str, name: str, path: str) -> None:
        """Point the catalog entry at ``path``. An entry with the same columns
        moves in one step, so readers always find the old or the new table."""
        table = f"`{self.namespace(layer)}`.`{name}`"
        self.create_namespaces((layer,))
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).schema == self.spark.read.parquet(path).schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(table)
                return
            # External tables: dropping the entry leaves the files alone.
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, path=path, source="parquet")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"`{self.namespace(layer)}`.`{name}`")

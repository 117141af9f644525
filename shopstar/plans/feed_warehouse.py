"""The warehouse kept up to date from CSV files as they arrive.

Each run takes the files that no run has loaded yet, from raw lines to the
order fact. Every table is a plain Parquet table with one partition per run,
and a run adds only what its files bring or change:

* the typed source tables and the dimensions get the accepted rows;
* ``rejects`` gets the rejected lines with file, line and reason;
* ``fact_orders`` gets all rows of the orders that the run touches: new orders,
  orders that a new payment names, and orders of a new product;
* ``replaced`` names the orders among them whose earlier fact rows are void.

A run counts once its name stands in ``runs``, which is written last, in one
file. Readers take only the partitions of runs that count, so a run that
stops halfway changes nothing, and the next one loads its files again. One
loader at a time may work on a folder.

What a run costs follows from what it touches. Orders and payments are also
partitioned by ranges of order ids, which are load positions and so stand
close together; a run reads the ranges it touches. Payments that name an
order not loaded yet wait in a partition of their own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import schemas
from shopstar.operators import cleaning, feeds, ordering, warehouse
from shopstar.session import new_run_id
from shopstar.sources.store import cut_lineage

ORDERS_A_RANGE = 1_000_000
#: Range of the payments whose order is not known when they arrive.
WAITING = -1
RUNS = "number long, run string"
FILES = "feed string, file_name string, last_row_id long"
REJECTS = "feed string, file_name string, line_no long, row_id long, reason string, line string"
CLEANERS = {"customers": cleaning.clean_customers, "products": cleaning.clean_products}


def _schema(text: str) -> T.StructType:
    return T.StructType.fromDDL(text)


@dataclass
class FeedWarehouse:
    """The tables under ``root``, empty until the first run."""

    spark: SparkSession
    root: str
    orders_a_range: int = ORDERS_A_RANGE

    def __post_init__(self) -> None:
        fact = warehouse.fact_orders(*[self.spark.createDataFrame([], s.schema) for s in (schemas.ORDERS, schemas.PAYMENTS, schemas.PRODUCTS)])
        self.schemas = {s.source: s.schema for s in schemas.TABLES} | {
            "dim_customers": schemas.CUSTOMERS.schema,
            "dim_products": schemas.PRODUCTS.schema,
            "fact_orders": fact.schema,
            "replaced": _schema("order_id long"),
            "files": _schema(FILES),
            "rejects": _schema(REJECTS),
        }
        self.ranged = {schemas.ORDERS.source, schemas.PAYMENTS.source}
        # Tables that exist from the start can be read before the first run.
        self.spark.createDataFrame([], RUNS).write.mode("ignore").parquet(self._path("runs"))

    def _path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    # ------------------------------------------------------------ reading

    def runs(self) -> dict[str, int]:
        """The runs that count, by name, with their numbers from 1."""
        return {r["run"]: r["number"] for r in self.spark.read.schema(RUNS).parquet(self._path("runs")).collect()}

    def _read(self, table: str, runs: dict[str, int]) -> DataFrame:
        """A table's rows of ``runs``, with ``run`` and, if it has ranges, ``range``."""
        partitions = ["range long"] * (table in self.ranged) + ["run string"]
        schema = T.StructType([*self.schemas[table].fields, *_schema(", ".join(partitions)).fields])
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(table)).where(F.col("run").isin(*runs))

    def table(self, name: str) -> DataFrame:
        """A source table, dimension, ``files`` or ``rejects``, as of the last run."""
        return self._read(name, self.runs()).select(self.schemas[name].fieldNames())

    def fact(self) -> DataFrame:
        """The order fact as of the last run."""
        runs = self.runs()
        number = F.create_map(*[F.lit(x) for pair in runs.items() for x in pair])[F.col("run")] if runs else F.lit(0)
        rows = self._read("fact_orders", runs).withColumn("__number", number)
        void = self._read("replaced", runs).groupBy(F.col("order_id").alias("__id")).agg(F.max(number).alias("__by"))
        return rows.join(void, (F.col("order_id") == F.col("__id")) & (F.col("__number") < F.col("__by")), "left_anti").select(warehouse.FACT_COLUMNS)

    # ------------------------------------------------------------ loading

    def _write(self, df: DataFrame, table: str, run: str) -> DataFrame:
        """Adds the partition ``run`` to ``table`` and returns its rows."""
        rows = df.select(*self.schemas[table].fieldNames(), *["range"] * (table in self.ranged), F.lit(run).alias("run"))
        by = ["run", "range"] if table in self.ranged else ["run"]
        (rows.hint("rebalance", "range") if table in self.ranged else rows).write.mode("append").partitionBy(*by).parquet(self._path(table))
        return self._read(table, {run: 0})

    def _range(self, order_id: Column, last_order: int) -> Column:
        known = order_id.between(1, last_order)
        return F.when(known, F.floor(order_id / self.orders_a_range)).otherwise(WAITING).cast("long")

    def load(self, lines: DataFrame) -> bool:
        """One run over the files of ``lines`` that are not loaded yet; False if there are none.

        Files come whole, and those of one feed in binary order of their names.
        """
        runs = self.runs()
        loaded = cut_lineage(self._read("files", runs).select("feed", "file_name", "last_row_id"), "loaded_files")
        new = lines.join(loaded.select("file_name"), "file_name", "left_anti")
        last = {r["feed"]: (r["name"], r["id"]) for r in loaded.groupBy("feed").agg(F.max("file_name").alias("name"), F.max("last_row_id").alias("id")).collect()}
        arrived = new.groupBy("feed").agg(F.min("file_name").alias("first")).collect()
        if not arrived:
            return False
        for feed, first in arrived:
            if feed in last and first < last[feed][0]:
                raise ValueError(f"{feed}: file {first} comes after {last[feed][0]}, which is loaded")

        run = new_run_id()
        before = F.coalesce(*[F.when(F.col("feed") == feed, F.lit(n)) for feed, (_, n) in last.items()], F.lit(0))
        judged = feeds.ingest(new).withColumn(feeds.ROW_ID, F.col(feeds.ROW_ID) + before)
        judged = cut_lineage(judged.select("feed", "file_name", "line_no", feeds.ROW_ID, "line", "accepted", "reason"), "arrived_lines")
        # A file without data lines leaves the numbering where it was.
        ends = judged.groupBy("file_name").agg(F.max(feeds.ROW_ID).alias("last_row_id"))
        files = new.select("feed", "file_name").distinct().join(ends, "file_name", "left")

        rows = {s.name: feeds.typed_rows(feeds.with_fields(judged), s) for s in schemas.TABLES}
        highest = judged.where("feed = 'orders'").agg(F.max(feeds.ROW_ID)).first()[0]
        last_order = highest or last.get("orders", ("", 0))[1]
        tables = {"rejects": feeds.rejected_lines(judged), "files": files.withColumn("last_row_id", F.coalesce("last_row_id", before))}
        for spec in schemas.TABLES:
            placed = {"range": self._range(F.col("order_id"), last_order)} if spec.source in self.ranged else {}
            tables[spec.source] = rows[spec.name].withColumns(placed)
        tables |= {f"dim_{name}": clean(rows[name]) for name, clean in CLEANERS.items()}
        # The tables don't depend on each other, so small ones needn't wait for large ones.
        with ThreadPoolExecutor(len(tables)) as pool:
            written = dict(zip(tables, pool.map(lambda name: self._write(tables[name], name, run), tables), strict=True))
        new_rows = {s.name: written[s.source] for s in schemas.TABLES}
        self._update_fact(run, runs, new_rows, last_order)
        self._finish(run, runs)
        return True

    def merge(self, orders: DataFrame, payments: DataFrame, products: DataFrame | None = None) -> None:
        """One run over typed rows with keys of their own instead of CSV lines.

        An order id that came before adds its rows to the earlier ones.
        """
        runs, run = self.runs(), new_run_id()
        orders = cut_lineage(orders, "arrived_orders")
        ranges = self._read(schemas.ORDERS.source, runs).agg(F.max("range")).first()[0]
        known = -1 if ranges is None else (ranges + 1) * self.orders_a_range - 1
        last_order = max(known, orders.agg(F.max("order_id")).first()[0] or 0)
        placed = self._range(F.col("order_id"), last_order)
        new = {
            "orders": self._write(orders.withColumn("range", placed), schemas.ORDERS.source, run),
            "payments": self._write(payments.withColumn("range", placed), schemas.PAYMENTS.source, run),
        }
        if products is not None:
            new["products"] = self._write(products, schemas.PRODUCTS.source, run)
        self._update_fact(run, runs, new, last_order)
        self._finish(run, runs)

    def _finish(self, run: str, runs: dict[str, int]) -> None:
        done = self.spark.createDataFrame([(len(runs) + 1, run)], RUNS).coalesce(1)
        done.write.mode("append").parquet(self._path("runs"))

    def _update_fact(self, run: str, runs: dict[str, int], new: dict[str, DataFrame], last_order: int) -> None:
        """Writes all fact rows of the orders that ``run`` touches."""
        orders, payments, products = (self._read(s.source, runs | {run: 0}) for s in (schemas.ORDERS, schemas.PAYMENTS, schemas.PRODUCTS))
        paid = new["payments"].where(F.col("range") != WAITING).select("order_id")
        touched = new["orders"].select("order_id").union(paid)
        if runs and "products" in new:
            # Orders can name a product before it is listed.
            of_new = self._read(schemas.ORDERS.source, runs).join(new["products"].select("product_id"), "product_id", "left_semi")
            touched = touched.union(of_new.select("order_id"))
        touched = cut_lineage(touched.distinct(), "touched_orders")
        ranges = [r[0] for r in touched.select(self._range(F.col("order_id"), last_order)).distinct().collect()]

        def named(df: DataFrame, among: list[int]) -> DataFrame:
            return df.where(F.col("range").isin(among)).join(touched, "order_id", "left_semi")

        # No payment can name an order without an id, so it is complete when it arrives.
        nameless = new["orders"].where("order_id is null")
        # More orders give more tasks, so that each joins about as many rows in runs of any size.
        tasks = ordering.range_count(touched.count())
        fact = warehouse.fact_orders(
            cleaning.clean_orders(named(orders, ranges).unionByName(nameless)).repartition(tasks, "order_id"),
            cleaning.clean_payments(named(payments, [*ranges, WAITING])).repartition(tasks, "order_id"),
            cleaning.clean_products(products),
        )
        self._write(fact, "fact_orders", run)
        self._write(named(self._read(schemas.ORDERS.source, runs), ranges).select("order_id").distinct(), "replaced", run)

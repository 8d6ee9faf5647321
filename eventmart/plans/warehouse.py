"""Persisting and publishing the model, and the full-refresh batch job.

Zones under one output root (any Hadoop-compatible URI):

* ``staging/raw_events_<run_id>``  - the unvalidated extract, read back by the later steps
* ``warehouse/<table>``            - four dimensions, the fact and two marts
* ``quarantine/quarantined_events`` - rejected events with their reasons

Each table is written whole with ``mode("overwrite")``, so a rerun after a failure replaces
whatever a stopped run left behind. The fact is restarted from its written copy before the
marts are built, which keeps the marts' plans short and independent of the dimension joins.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.config import QUARANTINE_TABLE, WAREHOUSE_TABLES
from eventmart.plans import model as M
from eventmart.plans.quality import QUARANTINE_COLUMNS, clean_rows, validate_staged
from eventmart.session import materialize, prepare
from eventmart.sources.deliveries import extract_raw_events
from eventmart.sources.staged import conform_staged

# The catalogue's database for tables that outlive a session.
CATALOGUE = "default"

TableCallback = Callable[[str, str], None]


def write_fact(fact: DataFrame, path: str) -> None:
    """Fact partitioned by event_type, rows ordered by event_date then product_type within it.

    Range partitioning on these and, last, the event's own key spreads the rows evenly over tasks,
    even if one day brings most renewals of a product, and lets each task write long sorted
    runs into few folders; Parquet min/max statistics then skip row groups on date and product.
    """
    keys = ["event_type", "event_date", "product_type", "event_sk"]
    laid_out = fact.repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid_out.write.mode("overwrite").partitionBy("event_type").parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a written fact back in its column order (the partition column moves to the end on disk)."""
    return spark.read.schema(M.FACT_SCHEMA).parquet(path).select(*M.FACT_COLUMNS)


def write_in_time_order(fact: DataFrame, path: str) -> None:
    """The whole fact in event-time order: within each file, and from file to file in order of their names."""
    keys = ["event_timestamp", "event_sk"]
    ordered = fact.select(*M.FACT_COLUMNS).repartitionByRange(*keys)
    ordered.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def read_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with ``time_position``: their place, from 1, when the files are read one after another."""
    stored = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    # One row for each file.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    return stored.join(F.broadcast(starts), "_file").withColumn(
        "time_position", F.col("_start") + F.col("_row") + 1
    ).drop("_file", "_row", "_start")


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a written table of the warehouse back, with its columns in order."""
    return read_fact(spark, path) if name == "fact_policy_events" else spark.read.parquet(path)


def open_warehouse(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """The tables that a full refresh left under ``output_root``, by name and ready for SQL.

    Nothing is rebuilt, and no session that wrote the tables is needed.
    """
    prepare(spark)
    paths = WarehousePaths(output_root)
    publish(spark, {name: paths.table(name) for name in WAREHOUSE_TABLES})
    return {name: spark.table(name) for name in WAREHOUSE_TABLES}


def write_sorted(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write ``df`` globally ordered by ``keys`` so that Parquet statistics skip on them."""
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(
        "overwrite"
    ).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Overwrite the quarantine table, also when there is no rejected row."""
    write_table(quarantine.select(*QUARANTINE_COLUMNS), path)


def publish(spark: SparkSession, tables: dict[str, str]) -> None:
    """Make each written table queryable by name in SQL, replacing earlier definitions."""
    for name, path in tables.items():
        read_table(spark, name, path).createOrReplaceTempView(name)


def publish_lasting(spark: SparkSession, tables: dict[str, str]) -> None:
    """Enter written tables in the session's catalogue, replacing earlier entries; their files stay.

    Other sessions find them by name: all of this application, and with a shared catalogue (a Hive
    metastore) later applications too. The fact's files are partitioned, which would move a column to
    the end, so its name is a view that puts it back.
    """
    for name, path in tables.items():
        fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in spark.createDataFrame([], M.SCHEMAS[name]).schema)
        partitioned = name == "fact_policy_events"
        stored = f"{name}_files" if partitioned else name
        spark.sql(f"DROP TABLE IF EXISTS {CATALOGUE}.{stored}")
        spark.sql(
            f"CREATE TABLE {CATALOGUE}.{stored} ({fields}) USING parquet "
            + ("PARTITIONED BY (event_type) " if partitioned else "") + f"LOCATION '{path}'"
        )
        if partitioned:
            spark.catalog.recoverPartitions(f"{CATALOGUE}.{stored}")
            spark.sql(f"CREATE OR REPLACE VIEW {CATALOGUE}.{name} AS SELECT {', '.join(M.FACT_COLUMNS)} FROM {CATALOGUE}.{stored}")


def describe_tables(spark: SparkSession, names: tuple[str, ...]) -> DataFrame:
    """One row per column of the named catalogue tables: its place, type, and how many rows lack it."""
    rows = []
    for name in names:
        table = spark.table(f"{CATALOGUE}.{name}")
        counts = table.agg(F.count(F.lit(1)), *[F.count_if(F.col(c).isNull()) for c in table.columns]).first()
        rows += [
            (name, place + 1, field.name, field.dataType.simpleString(), counts[0], counts[place + 1])
            for place, field in enumerate(table.schema)
        ]
    return spark.createDataFrame(
        rows, "table_name string, position long, column_name string, data_type string, row_count long, null_count long"
    )


@dataclass(frozen=True)
class WarehousePaths:
    root: str

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/staging"

    @property
    def warehouse(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine/{QUARANTINE_TABLE}"

    def table(self, name: str) -> str:
        return f"{self.warehouse}/{name}"

    def raw(self, run_id: str) -> str:
        return f"{self.staging}/raw_events_{run_id}"


def write_model(
    spark: SparkSession,
    built: M.Model,
    paths: WarehousePaths,
    on_table_written: TableCallback | None = None,
) -> dict[str, str]:
    """Write quarantine, dimensions, fact and marts; return table name -> path.

    The marts are computed from the written fact, read back.
    """
    done = on_table_written or (lambda name, path: None)
    written: dict[str, str] = {}

    write_quarantine(built.quarantine, paths.quarantine)
    written[QUARANTINE_TABLE] = paths.quarantine
    done(QUARANTINE_TABLE, paths.quarantine)

    for name, dim in built.dimensions.by_name().items():
        write_table(dim, paths.table(name))
        written[name] = paths.table(name)
        done(name, paths.table(name))

    fact_path = paths.table("fact_policy_events")
    write_fact(built.fact, fact_path)
    written["fact_policy_events"] = fact_path
    done("fact_policy_events", fact_path)

    fact = read_fact(spark, fact_path)
    status_path = paths.table("mart_policy_status")
    write_sorted(M.mart_policy_status(fact), status_path, ["status", "policy_sk"])
    written["mart_policy_status"] = status_path
    done("mart_policy_status", status_path)

    renewals_path = paths.table("mart_renewals_daily")
    write_sorted(M.mart_renewals_daily(fact), renewals_path, ["event_date", "product_type"])
    written["mart_renewals_daily"] = renewals_path
    done("mart_renewals_daily", renewals_path)
    return written


def new_run_id() -> str:
    """Twelve random lower-case hex digits."""
    return secrets.token_hex(6)


_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("raw_row_count", T.LongType()),
    T.StructField("clean_row_count", T.LongType()),
    T.StructField("quarantine_row_count", T.LongType()),
])


def full_refresh(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    run_id: str | None = None,
    on_table_written: TableCallback | None = None,
) -> DataFrame:
    """The whole batch job over a delivery's line listing.

    Extract (failing on no file or no record), stage the raw extract as
    ``raw_events_<run_id>``, validate it, write quarantine, dimensions, fact and marts,
    publish them by name, and report one row of counts.
    """
    prepare(spark)
    run = run_id or new_run_id()
    paths = WarehousePaths(output_root)

    raw = extract_raw_events(lines)
    raw_path = paths.raw(run)
    write_table(raw, raw_path)
    staged = conform_staged(spark.read.parquet(raw_path))

    validated = materialize(validate_staged(staged), "validated-events")
    built = M.build_model(validated)
    written = write_model(spark, built, paths, on_table_written)
    publish(spark, {name: written[name] for name in WAREHOUSE_TABLES})

    raw_count = spark.read.parquet(raw_path).count()
    clean_count = clean_rows(validated).count()
    quarantine_count = spark.read.parquet(written[QUARANTINE_TABLE]).count()
    return spark.createDataFrame([(run, raw_count, clean_count, quarantine_count)], _RUN_SCHEMA)


def table_counts(spark: SparkSession, tables: dict[str, str], names: tuple[str, ...]) -> DataFrame:
    """One row per table: its name and the row count read back from storage."""
    rows = [(name, read_table(spark, name, tables[name]).count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, row_count long")


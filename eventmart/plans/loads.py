"""A warehouse that grows delivery by delivery and keeps every surrogate key it has handed out.

Under one root, each table has a folder for every load, and ``loads`` lists the finished ones with the
files they brought. That entry is written last, as one file. Readers follow the list, so a load that
stopped half-way is invisible, and running it again starts afresh beside it. Nothing is overwritten.

The fact, the quarantine and the dimensions of customers, products and regions only gain rows. The policy
dimension and both marts, whose rows can change, are written anew with each load; the fact is read for that
only where the delivery brought renewals of the same day and product. One load may run at a time.

A correction (:mod:`eventmart.plans.corrections`) is listed like a load. It writes all tables but the fact
anew; of the fact, events of a withdrawn file are left out when it is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.config import QUARANTINE_TABLE
from eventmart.operators.keys import dense_key_over_distinct, with_dense_key
from eventmart.plans import model as M
from eventmart.plans.quality import FEED_DELIVERED, clean_rows, quarantined_events, validate_staged
from eventmart.plans.warehouse import new_run_id, write_fact
from eventmart.session import materialize, prepare
from eventmart.sources.deliveries import extract_records, selected_lines

_REPLACED = ("dim_policy", "mart_policy_status", "mart_renewals_daily")
_LOADS = "load string, number int, source_file string, last_event_sk long, correction string"
WITHDRAWAL = "withdrawal"
# Where an event stands in order of arrival: kept beside its row, as keys of repaired events come late.
_PLACES = {"fact_policy_events": "arrived_in int, _source_line long", QUARANTINE_TABLE: "arrived_in int"}

PLACE = ("arrived_in", "_source_line")
# Dimensions of plain values: the columns of a value, and its key.
MEMBERS = {
    "dim_customer": (["customer_id"], "customer_sk"),
    "dim_product": (["product_type", "brand"], "product_sk"),
    "dim_region": (["region"], "region_sk"),
}

StepCallback = Callable[[str], None]


class GrowingWarehouse:
    """The tables under ``root`` as of the last finished load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = prepare(spark), root.rstrip("/")
        self.refresh()

    def refresh(self) -> None:
        try:
            self.loads = self.spark.read.schema(_LOADS).parquet(f"{self.root}/loads")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.loads = self.spark.createDataFrame([], _LOADS)
        found = self.loads.groupBy("load", "number").agg(
            F.max("last_event_sk").alias("last"), F.max("correction").alias("correction"), F.max("source_file").alias("file")
        ).orderBy("number").collect()
        self.names = [row.load for row in found]  # one a delivery or correction
        self.last_event_sk = found[-1]["last"] if found else 0
        self._corrections = [at for at, row in enumerate(found) if row.correction]
        self._withdrawn = [(at, found[at].file) for at in self._corrections if found[at].correction == WITHDRAWAL]

    def files(self) -> DataFrame:
        """``source_file`` of every delivered file that was not withdrawn since."""
        known = self.loads.filter("source_file is not null").groupBy("source_file").agg(F.max_by(
            F.coalesce("correction", F.lit("")), "number"
        ).alias("last"))
        return known.filter(F.col("last") != WITHDRAWAL).select("source_file")

    def holding(self, name: str) -> list[str]:
        """The loads that hold the present rows of a table."""
        if name in _REPLACED:
            return self.names[-1:]
        return self.names if name == "fact_policy_events" or not self._corrections else self.names[self._corrections[-1]:]

    def last_key(self, name: str, key: str) -> int:
        """The largest key a dimension ever handed out, also to members that have left it."""
        past = self.names
        if name in _REPLACED:  # only corrections take members out
            past = [past[at - 1] for at in self._corrections if at] + past[-1:]
        return self.table(name, past).agg(F.max(key)).first()[0] or 0

    def table(self, name: str, loads: Sequence[str] | None = None, places: bool = False) -> DataFrame:
        """A table as of the last finished load, or what the named ``loads`` wrote of it.

        With ``places``, events also have the columns that tell their order of arrival.
        """
        if loads is None:
            loads = self.holding(name)
        schema = f"{M.SCHEMAS[name]}, {_PLACES[name]}" if places else M.SCHEMAS[name]
        if not loads:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, load string").parquet(f"{self.root}/{name}")
        columns = [field.name for field in self.spark.createDataFrame([], schema).schema]
        rows = rows.filter(F.col("load").isin(*loads))
        for at, file in self._withdrawn if name == "fact_policy_events" else ():
            rows = rows.filter(~((F.col("_source_file") == file) & F.col("load").isin(*self.names[:at])))
        return rows.select(*columns)


def _same(left: Sequence[str], right: Sequence[str]) -> F.Column:
    return reduce(and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)))


def without(rows: DataFrame, others: DataFrame, columns: Sequence[str], how: str = "left_anti") -> DataFrame:
    """The rows whose ``columns`` are not (or, with ``left_semi``, are) in ``others``, null equal to null."""
    names = [f"_other_{c}" for c in columns]
    return rows.join(others.select(*columns).toDF(*names), _same(columns, names), how)


def new_members(known: DataFrame, events: DataFrame, columns: list[str], key: str, last: int) -> DataFrame:
    """Values that the dimension lacks, with keys after ``last``, in the dimension's order."""
    found = without(events.select(*columns).distinct(), known, columns)
    return dense_key_over_distinct(found, columns, key).withColumn(key, F.col(key) + last).select(*columns, key)


def _grown_policies(known: DataFrame, events: DataFrame, last: int) -> DataFrame:
    """The policy dimension with new policies, and with attributes that were unknown before."""
    names = ("customer_id", "product_type", "brand", "region")
    firsts = materialize(M.first_attributes(events), "policy-attributes")
    filled = known.join(firsts.select("policy_id", *[F.col(c).alias(f"new_{c}") for c in names]), "policy_id", "left").select(
        "policy_id", *[F.coalesce(c, f"new_{c}").alias(c) for c in names], "policy_sk"
    )
    added = with_dense_key(without(firsts, known, ["policy_id"]), [F.col("policy_id").asc()], "policy_sk")
    return filled.unionByName(added.withColumn("policy_sk", F.col("policy_sk") + last).select(*filled.columns))


def _grown_status(known: DataFrame, fact: DataFrame) -> DataFrame:
    """The latest status of each policy; at one instant the new delivery came later."""
    both = known.withColumn("new", F.lit(0)).unionByName(M.mart_policy_status(fact).withColumn("new", F.lit(1)))
    values = [c for c in known.columns if c != "policy_sk"]
    picked = both.groupBy("policy_sk").agg(F.max_by(F.struct(*values), F.struct("last_event_at", "new")).alias("latest"))
    return picked.select("policy_sk", "latest.*")


def grown_renewals(known: DataFrame, fact: DataFrame, added: DataFrame) -> DataFrame:
    """The daily renewals; medians of days and products with new renewals are taken over all of theirs."""
    keys = ["event_date", "product_type"]
    touched = materialize(added.filter(F.col("event_type") == "renewal").select(*keys).distinct(), "touched-days")
    renewals = fact.filter(F.col("event_type") == "renewal")
    return without(known, touched, keys).unionByName(
        M.mart_renewals_daily(without(renewals, touched, keys, "left_semi"))
    )


def finish(warehouse: GrowingWarehouse, load: str, files: DataFrame, events: DataFrame, correction: str | None = None) -> None:
    """List a load with its ``source_file`` names, once all of its tables are written."""
    last = events.agg(F.coalesce(F.max("event_sk"), F.lit(warehouse.last_event_sk))).first()[0]
    files.select(
        F.lit(len(warehouse.names) + 1).alias("number"), "source_file", F.lit(last).cast("long").alias("last_event_sk"),
        F.lit(correction).cast("string").alias("correction"),
    ).coalesce(1).write.parquet(f"{warehouse.root}/loads/load={load}")
    warehouse.refresh()


def add_events(
    warehouse: GrowingWarehouse, validated: DataFrame, files: DataFrame, on_written: StepCallback | None = None
) -> DataFrame:
    """Add validated events and the ``source_file`` names they came with as one load; return their fact rows.

    Dimension members and events that are new get keys after the largest ones handed out. The tables then
    equal, but for key numbers, those built from all loads' events at once.
    """
    load, done = new_run_id(), on_written or (lambda name: None)
    spark, root, before = warehouse.spark, warehouse.root, warehouse.names

    def write(name: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{root}/{name}/load={load}")
        done(name)

    validated = materialize(validated, "validated-events")
    now = [*before, load]
    write(QUARANTINE_TABLE, quarantined_events(validated).withColumn("arrived_in", F.lit(len(now))))
    events = M.sequence_events(clean_rows(validated), stored=True).withColumn("arrived_in", F.lit(len(now)))
    events = events.withColumn("event_sk", F.col("event_sk") + warehouse.last_event_sk)

    found = materialize(M.attribute_sets(events), "attribute-sets")
    for name, (columns, key) in MEMBERS.items():
        members = found.filter(F.col("region").isNotNull()) if name == "dim_region" else found
        write(name, new_members(warehouse.table(name), members, columns, key, warehouse.last_key(name, key)))
    write("dim_policy", _grown_policies(warehouse.table("dim_policy"), found, warehouse.last_key("dim_policy", "policy_sk")))

    dimensions = M.Dimensions(
        *(warehouse.table(name, [*warehouse.holding(name), load]) for name in MEMBERS), warehouse.table("dim_policy", [load]), found
    )
    write_fact(M.fact_policy_events(events, dimensions, PLACE), f"{root}/fact_policy_events/load={load}")
    done("fact_policy_events")
    added = warehouse.table("fact_policy_events", [load])
    write("mart_policy_status", _grown_status(warehouse.table("mart_policy_status"), added))
    write("mart_renewals_daily", grown_renewals(
        warehouse.table("mart_renewals_daily"), warehouse.table("fact_policy_events", now), added
    ))

    # A row without a file, so that a load without any is listed too.
    names = files.select("source_file").union(spark.createDataFrame([(None,)], "source_file string")).distinct()
    finish(warehouse, load, names, events)
    return warehouse.table("fact_policy_events", [load])


def add_staged_events(warehouse: GrowingWarehouse, staged: DataFrame) -> DataFrame:
    """Add a staged extract, usually the first load."""
    return add_events(warehouse, validate_staged(staged), staged.select(F.col("_source_file").alias("source_file")).distinct())


def add_delivery(warehouse: GrowingWarehouse, lines: DataFrame, on_written: StepCallback | None = None) -> DataFrame:
    """Add the files of a delivery that no finished load brought yet; return their fact rows.

    ``lines`` is a line listing (:mod:`eventmart.sources.deliveries`). A delivery without a new file changes nothing.
    """
    chosen = selected_lines(lines)
    files = chosen.select(F.col("file_name").alias("source_file")).distinct()
    files = materialize(without(files, warehouse.files(), ["source_file"]), "new-files")
    if files.isEmpty():
        return warehouse.table("fact_policy_events", [])
    new = chosen.join(files, F.col("file_name") == F.col("source_file"), "left_semi")
    return add_events(warehouse, validate_staged(extract_records(new, with_channel=True), feed=FEED_DELIVERED), files, on_written)

"""Storage for the star schema: its tables, quarantine tables, load log and query helpers."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, explode, lit, when

from haulhouse.functions.text import quoted
from haulhouse.model.feeds import SERVICE_EVENT
from haulhouse.model.star import (
    FACT_SHIPMENTS,
    GOLD_TABLES,
    MEASURES,
    UNKNOWN_KEY,
    GoldTable,
)
from haulhouse.operators.joins import lookup_join, multi_lookup_join
from haulhouse.session import configure_session, run_concurrently
from haulhouse.sources.files import StoragePath
from haulhouse.sources.ledger import CommitLog
from haulhouse.sources.tables import LOAD_DATE, to_schema_ddl
from haulhouse.sources.versioned import VersionedTable

REJECTED_SHIPMENTS = "rejected_shipments"
HELD_SERVICE_EVENTS = "held_service_events"

# Maps the fact table's surrogate foreign keys to the natural key columns they resolve to.
NATURAL_KEYS = {
    "pickup_location_key": "pickup_address",
    "delivery_location_key": "delivery_address",
    "client_key": "client_id",
    "carrier_key": "carrier_id",
    "driver_key": "driver_id",
    "vehicle_key": "vehicle_id",
}
DIMENSION_BY_FOREIGN_KEY = {
    field.name: field.refers_to for field in FACT_SHIPMENTS.fields if field.refers_to
}
NULLABLE_FOREIGN_KEYS = [
    field.name
    for field in FACT_SHIPMENTS.fields
    if field.refers_to and not field.required
]

# Up to this many lookups, chaining joins on full rows shuffles no more data than looking up the keys separately.
_MAX_CHAINED_LOOKUPS = 2

_PUBLISHED_MARKER = "Published by haulhouse"

_QUARANTINE_SCHEMAS = {
    REJECTED_SHIPMENTS: {
        "shipment_id": "bigint",
        "tender_id": "bigint",
        "reason": "string",
        "silver_rows": "bigint",
    },
    HELD_SERVICE_EVENTS: {
        **SERVICE_EVENT.columns,
        LOAD_DATE: "date",
        "reason": "string",
    },
}


class StarSchema:
    """A Gold directory containing the eight star schema tables and two quarantine tables."""

    def __init__(self, spark: SparkSession, gold_dir: str):
        self.spark = configure_session(spark)
        self.folder = gold_dir
        self.tables = {name: self._open(table) for name, table in GOLD_TABLES.items()}
        for name, columns in _QUARANTINE_SCHEMAS.items():
            self.tables[name] = VersionedTable(
                spark,
                f"{gold_dir}/{name}",
                columns,
                list(columns)[:1],
                null_is_key=True,
            )
        self._loads = CommitLog(spark, f"{gold_dir}/loads")

    def _open(self, table: GoldTable) -> VersionedTable:
        columns = {
            field.name: field.data_type for field in table.fields + table.bookkeeping
        }
        surrogate_key = table.primary_key if table.generated_key else None
        # Loads join on the natural key, so keying on it avoids a shuffle. The fact's dimensions use the
        # primary key instead, because their N/A member may share a natural key with a real member.
        key = (
            [table.primary_key]
            if table.name in DIMENSION_BY_FOREIGN_KEY.values()
            else table.natural_key
        )
        return VersionedTable(
            self.spark,
            f"{self.folder}/{table.name}",
            columns,
            key,
            surrogate_key,
            table.sort_by,
        )

    def begin_load(self, silver_run: int | None = None) -> int:
        """Start a load and return its number. Calling again for the same Silver run resumes that run's load."""
        load_number = self._loads.last_number()
        if (
            silver_run is None
            or not load_number
            or self._loads.read(load_number)["silver_run"] != silver_run
        ):
            load_number += 1
            self._loads.append({"silver_run": silver_run}, load_number)
        return load_number

    def merged_silver_run(self) -> int | None:
        """Return the Silver run of the latest load completed by all tables, if any."""
        last_completed_load = min(
            table.version().load for table in self.tables.values()
        )
        return (
            self._loads.read(last_completed_load)["silver_run"]
            if last_completed_load
            else None
        )

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table's declared columns. Later loads don't affect the returned DataFrame."""
        df = self.tables[name].read()
        return df.selectExpr(*GOLD_TABLES[name].columns) if name in GOLD_TABLES else df

    def members(self, name: str) -> DataFrame:
        """Read all stored columns of a dimension, excluding its N/A member."""
        return (
            self.tables[name]
            .read()
            .where(f"{GOLD_TABLES[name].primary_key} != {UNKNOWN_KEY}")
        )

    def current_members(self, name: str) -> DataFrame:
        """Return the current version of each of a dimension's ``members``."""
        members = self.members(name)
        return (
            members.where("is_current") if "is_current" in members.columns else members
        )

    def shipments(self, *natural_keys: str, show_unknown: bool = False) -> DataFrame:
        """Return the fact table with the given ``NATURAL_KEYS`` columns looked up from the dimensions.

        N/A members resolve to null unless ``show_unknown`` is set, since a real member may have the same natural key.
        """
        read_dimension = self.read if show_unknown else self.members
        return with_natural_keys(
            self.read(FACT_SHIPMENTS.name), read_dimension, natural_keys
        )

    def service_history(self, vehicle_key: int) -> DataFrame:
        """Return the service events of one vehicle version. Files are sorted by this key to enable data skipping."""
        return self.read("dim_vehicle_service").where(col("vehicle_key") == vehicle_key)

    def totals(self, group_by: Mapping[str, str]) -> DataFrame:
        """Aggregate the shipment count, distinct clients and five measures by any star schema attributes.

        ``group_by`` maps output columns to a fact column or to ``role.attribute``, where a role is a
        foreign key without its ``_key`` suffix, as in ``delivery_date.year`` or ``pickup_location.state``.
        """
        exprs_by_role = defaultdict(list)
        for name, source in group_by.items():
            role, _, attribute = source.rpartition(".")
            exprs_by_role[role].append(f"{quoted(attribute)} AS {quoted('_' + name)}")
        fact_df = self.read(FACT_SHIPMENTS.name).selectExpr(
            "*", *exprs_by_role.pop("", ())
        )
        for role, attribute_exprs in exprs_by_role.items():
            key = f"{role}_key"
            if key not in DIMENSION_BY_FOREIGN_KEY:
                raise ValueError(f"the fact has no role named {role}")
            dimension = GOLD_TABLES[DIMENSION_BY_FOREIGN_KEY[key]]
            dimension_df = self.read(dimension.name).selectExpr(
                f"{dimension.primary_key} AS {key}", *attribute_exprs
            )
            fact_df = lookup_join(fact_df, dimension_df, key)
        # Explode each fact into one row for the distinct client count and one for the measures. With a single
        # row, the measures would be shuffled per group and client; this way each task pre-aggregates them per group.
        exploded_df = fact_df.withColumn("is_measured", explode(lit([True, False])))
        is_measured = col("is_measured")
        return exploded_df.groupBy(
            *(col(quoted("_" + name)).alias(name) for name in group_by)
        ).agg(
            count_if(is_measured).alias("shipments"),
            count_distinct(when(~is_measured, col("client_key"))).alias("clients"),
            *(
                F.sum(when(is_measured, col(measure))).alias(measure)
                for measure in MEASURES
            ),
        )

    def publish(self, database: str) -> None:
        """Compact the eight tables and register them in the catalog for SQL-only consumers.

        A conflicting table or view that haulhouse didn't publish is renamed, not dropped.
        """
        database_location = self._sql_path(f"{self.folder}/catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {database_location}"
        )
        run_concurrently(
            self.spark,
            [partial(self._publish, table, database) for table in GOLD_TABLES.values()],
        )

    def _publish(self, table: GoldTable, database: str) -> None:
        name = f"{quoted(database)}.{table.name}"
        location = self._sql_path(self.tables[table.name].compact())
        schema_ddl = to_schema_ddl(
            {field.name: field.data_type for field in table.fields}
        )
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.catalog.getTable(name).description != _PUBLISHED_MARKER
        ):
            object_type = (
                "VIEW"
                if self.spark.catalog.getTable(name).tableType == "VIEW"
                else "TABLE"
            )
            self.spark.sql(
                f"ALTER {object_type} {name} RENAME TO {name}_replaced_{uuid4().hex}"
            )
        definition = f"({schema_ddl}) USING parquet COMMENT '{_PUBLISHED_MARKER}' LOCATION {location}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")

    def _sql_path(self, path: str) -> str:
        uri = StoragePath(self.spark, path).qualified_path()
        return "'" + uri.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_key_mapping(dimension_df: DataFrame, foreign_key: str) -> DataFrame:
    """Select a dimension's surrogate and natural keys, aliased for the given foreign key of the fact table."""
    table = GOLD_TABLES[DIMENSION_BY_FOREIGN_KEY[foreign_key]]
    return dimension_df.select(table.primary_key, table.natural_key[0]).toDF(
        foreign_key, NATURAL_KEYS[foreign_key]
    )


def with_natural_keys(
    fact_df: DataFrame,
    read_dimension: Callable[[str], DataFrame],
    natural_keys: Collection[str],
) -> DataFrame:
    """Add the given ``NATURAL_KEYS`` columns to fact rows, using ``read_dimension`` to get each dimension by name."""
    # Join addresses last, so that the widest columns pass through the fewest joins.
    foreign_keys = [
        key
        for key, natural_key in reversed(NATURAL_KEYS.items())
        if natural_key in natural_keys
    ]
    lookups = {
        key: get_key_mapping(read_dimension(DIMENSION_BY_FOREIGN_KEY[key]), key)
        for key in foreign_keys
    }
    if len(lookups) > _MAX_CHAINED_LOOKUPS:
        return multi_lookup_join(fact_df, "shipment_id", lookups)
    for key, lookup_df in lookups.items():
        fact_df = lookup_join(fact_df, lookup_df, key)
    return fact_df

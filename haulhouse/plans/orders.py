"""Two data marts built entirely from declarative mappings: an order star schema and a monthly tender summary."""

from decimal import Decimal
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from haulhouse.functions.times import date_key, iso_date, iso_month
from haulhouse.model.vocabulary import TEMPERATURE
from haulhouse.operators.joins import translate_key
from haulhouse.operators.mapping import (
    DECIMAL,
    DIRECT,
    SURROGATE_KEY,
    TIMESTAMP,
    MappingEntry,
    aggregate_with,
    apply_mapping,
    decode_status,
    default,
    derive_with,
    standardize_to,
)
from haulhouse.operators.merge import insert_new_rows
from haulhouse.session import configure_session
from haulhouse.sources.versioned import VersionedTable

# Source systems encode a completed order as either C or F.
_ORDER_STATUS = {"C": "Completed", "F": "Completed"}

CUSTOMER_MAPPING = (MappingEntry("o_custkey", DIRECT, "customer_id"),)

ORDER_MAPPING = (
    MappingEntry("o_orderkey", DIRECT, "order_key"),
    MappingEntry(
        "o_orderdate", derive_with("The day as YYYYMMDD", date_key), "order_date_key"
    ),
    MappingEntry(
        "o_orderdate", derive_with("The day as YYYY-MM-DD", iso_date), "order_date"
    ),
    MappingEntry(
        "o_totalprice",
        default(0),
        "total_amount",
        "A missing price is 0, an unusable one null.",
    ),
    MappingEntry("total_amount", DECIMAL, "total_amount"),
    MappingEntry("o_orderstatus", decode_status(_ORDER_STATUS), "order_status"),
    *CUSTOMER_MAPPING,
)

TENDER_SUMMARY_GRAIN = ("client_id", "due_month", "temp_requirements")
TENDER_SUMMARY_MAPPING = (
    MappingEntry("client_id", DIRECT, "client_id"),
    MappingEntry("weight", DECIMAL, "pounds"),
    MappingEntry("distance", DECIMAL, "miles"),
    MappingEntry("expected_delivery_date", TIMESTAMP, "due"),
    MappingEntry("pounds", default(Decimal(0)), "pounds"),
    MappingEntry("miles", default(Decimal(0)), "miles"),
    MappingEntry("temp_requirements", standardize_to(TEMPERATURE), "temp_requirements"),
    MappingEntry("due", derive_with("The month as YYYY-MM", iso_month), "due_month"),
    MappingEntry(
        ("pounds", "miles"), derive_with("Weight times distance", mul), "haulage"
    ),
    MappingEntry("pounds", aggregate_with("Count the rows", count), "tender_rows"),
    MappingEntry("pounds", aggregate_with("Sum", F.sum), "weight_lbs"),
    MappingEntry("haulage", aggregate_with("Sum", F.sum), "pound_miles"),
    MappingEntry(TENDER_SUMMARY_GRAIN, SURROGATE_KEY, "summary_key"),
)


def load_orders(orders: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``fact_orders``, insert new customers into ``dim_customer``, and return both stored tables."""
    spark = configure_session(orders.sparkSession)
    columns = {"customer_key": "bigint", "customer_id": "bigint"}
    customer_table = VersionedTable(
        spark, f"{output_dir}/dim_customer", columns, ["customer_key"], "customer_key"
    )
    customer_ids = apply_mapping(
        orders, CUSTOMER_MAPPING, grain=["customer_id"]
    ).dropna()
    load_number = customer_table.version().load + 1
    insert_new_rows(customer_table, customer_ids, ["customer_id"], load_number)

    customers = customer_table.read()
    fact_df = translate_key(
        apply_mapping(orders, ORDER_MAPPING), customers, "customer_id", "customer_key"
    )
    fact_table = VersionedTable(
        spark, f"{output_dir}/fact_orders", dict(fact_df.dtypes), ["order_key"]
    )
    fact_table.overwrite(fact_df, load_number)
    return fact_table.read(), customers


def summarize_tenders(raw_tenders: DataFrame) -> DataFrame:
    """Aggregate the row count, weight and pound-miles of all tender rows by client, due month and temperature."""
    return apply_mapping(
        raw_tenders, TENDER_SUMMARY_MAPPING, grain=TENDER_SUMMARY_GRAIN
    )

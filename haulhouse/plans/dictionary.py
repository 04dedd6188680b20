"""Data documentation built by profiling: the data dictionary, its index and column lineage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulhouse.model.feeds import FEEDS, Feed
from haulhouse.operators.mapping import build_lineage_records
from haulhouse.operators.profile import (
    estimate_distinct,
    estimate_frequent_values,
    count_nulls,
    profile_columns,
    profile_table,
)
from haulhouse.operators.summaries import add_label_columns
from haulhouse.session import configure_session, run_concurrently
from haulhouse.sources.tables import (
    LOAD_DATE,
    Layer,
    create_literal_df,
    to_schema_ddl,
    union_all,
    write_table,
)

# Foreign key and address columns with known data skew.
_SKEWED_COLUMNS = {
    "shipment": ("tender_id", "pickup_point", "delivery_point"),
    "tender": ("client_id",),
    "brokered_shipment": ("carrier_id",),
}


def write_dictionary(
    spark: SparkSession, silver_dir: str, output_dir: str
) -> DataFrame:
    """Write ``data_dictionary``: each Silver column's type, nulls, distinct count, samples and description."""
    description_records = [
        {"table_name": name, "column_name": entry.target, "description": entry.notes}
        for name, feed in FEEDS.items()
        for entry in feed.mapping
    ]
    descriptions = create_literal_df(
        spark,
        description_records,
        "table_name string, column_name string, description string",
    )
    profile = profile_columns(_read_silver_with_file_schemas(spark, silver_dir))
    dictionary_df = profile.join(
        descriptions, ["table_name", "column_name"], "left"
    ).fillna({"description": ""})
    return write_table(dictionary_df, f"{output_dir}/data_dictionary")


def write_dictionary_index(
    spark: SparkSession, silver_dir: str, output_dir: str
) -> DataFrame:
    """Write ``dictionary_index``: a table-level profile of each Silver table."""
    tables = enumerate(
        _read_silver_with_file_schemas(spark, silver_dir).items(), start=1
    )
    profiles = [
        add_label_columns(profile_table(df), ordinal=ordinal, table_name=name)
        for ordinal, (name, df) in tables
    ]
    return write_table(union_all(profiles), f"{output_dir}/dictionary_index")


def _read_silver_with_file_schemas(
    spark: SparkSession, silver_dir: str
) -> dict[str, DataFrame]:
    """Read the Silver tables with schemas inferred from their files, so the dictionary reflects what is stored."""

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(f"{silver_dir}/{name}").drop(LOAD_DATE)

    return dict(
        zip(
            FEEDS,
            run_concurrently(
                configure_session(spark), [partial(read_table, name) for name in FEEDS]
            ),
        )
    )


def quick_profile(silver: Layer) -> DataFrame:
    """Return null counts and approximate distinct counts for all Silver columns, scanning each table once."""
    return union_all(
        add_label_columns(
            estimate_distinct(silver[name].drop(LOAD_DATE)), table_name=name
        )
        for name in FEEDS
    )


def hot_keys(silver: Layer, share: float = 0.01) -> DataFrame:
    """Return the tenders, addresses, clients and carriers that account for at least ``share`` of their feed's rows."""
    return union_all(
        add_label_columns(
            estimate_frequent_values(silver[name], columns, share), table_name=name
        )
        for name, columns in _SKEWED_COLUMNS.items()
    )


def build_column_lineage(bronze: Layer, silver: Layer) -> DataFrame:
    """Return each Silver column's source column and transformation rule, with source and target null counts."""
    records = [
        record
        for feed in FEEDS.values()
        for record in _build_feed_lineage_records(feed)
    ]
    lineage_df = create_literal_df(
        bronze.spark, records, to_schema_ddl(dict.fromkeys(records[0], "string"))
    )
    source_null_counts = union_all(
        add_label_columns(count_nulls(bronze[name], feed.raw_columns), table=name)
        for name, feed in FEEDS.items()
    ).toDF("target_table", "source_column", "source_nulls")
    target_null_counts = union_all(
        add_label_columns(count_nulls(silver[name], feed.columns), table=name)
        for name, feed in FEEDS.items()
    ).toDF("target_table", "target_column", "target_nulls")
    return (
        lineage_df.join(source_null_counts, ["target_table", "source_column"])
        .join(target_null_counts, ["target_table", "target_column"])
        .select(*lineage_df.columns, "source_nulls", "target_nulls")
    )


def _build_feed_lineage_records(feed: Feed) -> list[dict]:
    """Build a feed's lineage records, appending each source column's quality rules to its transformation rule."""
    records = build_lineage_records(feed.mapping, f"raw_{feed.name}", feed.name)
    for record in records:
        for rule in feed.rules:
            if rule.column == record["source_column"]:
                record[
                    "transformation_rule"
                ] += f"; {rule.action} if {rule.name.replace('_', ' ')}"
    return records

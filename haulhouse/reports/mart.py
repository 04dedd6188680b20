"""Data access for reports: the fact and dimensions by natural key, derived from Silver or read from Gold."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from haulhouse.model.star import MEASURES
from haulhouse.operators.dimensions import build_scd2_versions
from haulhouse.operators.joins import lookup_join, translate_key
from haulhouse.operators.latest import get_earliest_records
from haulhouse.plans.gold.facts import get_accepted_shipments, assess_shipments
from haulhouse.plans.gold.members import SCD2_VEHICLE_COLUMNS, build_vehicle_snapshots
from haulhouse.plans.gold.store import StarSchema
from haulhouse.plans.silver import get_current_records
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import Layer

_FACT_COLUMNS = (
    "shipment_id",
    "delivery_date_key",
    "shipment_type",
    "delivery_status",
    "temp_requirements",
    *MEASURES,
)
_SERVICE_COLUMNS = (
    "vehicle_id",
    "service_event_id",
    "service_date",
    "service_type",
    "mechanic_cost_usd",
)


class Mart:
    """Derives the star schema's contents from Silver on the fly, so reports can run without a Gold load."""

    def __init__(self, silver: Layer):
        self.silver = silver

    @cached_property
    def scratch(self) -> ScratchSpace:
        """Scratch space for intermediate tables. DataFrames returned by reports may still read from it."""
        return ScratchSpace(self.silver.spark)

    def facts(self, *natural_keys: str) -> DataFrame:
        """Return the fact columns plus the given natural keys, such as ``client_id`` or ``pickup_address``.

        A driver, vehicle or carrier that is missing from its dimension may appear as either its ID or null.
        """
        with_dispatch = "driver_id" in natural_keys or "vehicle_id" in natural_keys
        return get_accepted_shipments(
            assess_shipments(self.silver, with_dispatch)
        ).select(*_FACT_COLUMNS, *natural_keys)

    def promised_facts(self) -> DataFrame:
        """Return facts whose tender has an ``expected_delivery_date``, including that column and ``delivery_date``.

        Gold stores only dates, so these timestamps always come from Silver.
        """
        return get_accepted_shipments(assess_shipments(self.silver)).where(
            "expected_delivery_date IS NOT NULL"
        )

    def clients(self) -> DataFrame:
        """Return each client's ID and name."""
        return get_current_records(self.silver, "client", "company_name")

    def carriers(self) -> DataFrame:
        """Return each carrier's ID, name and compliance status."""
        return get_current_records(
            self.silver, "third_party_carrier", "carrier_name", "compliance_status"
        )

    def vehicles(self) -> DataFrame:
        """Return all SCD Type 2 versions of every vehicle."""
        return build_scd2_versions(
            build_vehicle_snapshots(self.silver), "vehicle_id", SCD2_VEHICLE_COLUMNS
        )

    def services(self) -> DataFrame:
        """Return the earliest record of each service event, limited to known vehicles."""
        events = get_earliest_records(
            self.silver["service_event"], "service_event_id"
        ).select(*_SERVICE_COLUMNS)
        return lookup_join(
            events,
            self.silver["vehicle"].select("vehicle_id").distinct(),
            "vehicle_id",
            "inner",
        )


class GoldMart(Mart):
    """Reads the same data from a loaded Gold star schema."""

    def __init__(self, silver: Layer, star: StarSchema):
        super().__init__(silver)
        self.star = star

    def facts(self, *natural_keys: str) -> DataFrame:
        return self.star.shipments(*natural_keys).select(*_FACT_COLUMNS, *natural_keys)

    def clients(self) -> DataFrame:
        return self.star.members("dim_client").select("client_id", "company_name")

    def carriers(self) -> DataFrame:
        return self.star.members("dim_carrier").select(
            "carrier_id", "carrier_name", "compliance_status"
        )

    def vehicles(self) -> DataFrame:
        return self.star.members("dim_vehicle").drop("vehicle_key")

    def services(self) -> DataFrame:
        events = self.star.read("dim_vehicle_service")
        vehicles = self.star.members("dim_vehicle")
        return translate_key(events, vehicles, "vehicle_key", "vehicle_id").select(
            *_SERVICE_COLUMNS
        )


def sum_measures(*measures: str) -> list[Column]:
    """Return an exact decimal sum for each measure, aliased to the measure's name."""
    return [
        expr(f"CAST(sum({measure}) AS decimal(20,2)) AS {measure}")
        for measure in measures
    ]

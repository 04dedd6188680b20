"""The Gold star schema: one fact table at shipment grain and seven dimensions.

Parquet does not enforce the declared constraints, so the audits check them on both the Gold tables
and their Silver source columns. Strings are never truncated to their declared length.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from haulhouse.operators.dimensions import SOURCE_DATE

FIRST_DAY = date(1995, 1, 1)
LAST_DAY = date(2035, 12, 31)
MEASURES = (
    "distance_miles",
    "weight_lbs",
    "fuel_cost_usd",
    "rate_usd",
    "profit_margin_usd",
)

# Key of the optional unknown (N/A) member, and placeholder values for its required columns by data type.
UNKNOWN_KEY = -1
UNKNOWN_VALUES = {
    "bigint": -1,
    "int": -1,
    "string": "N/A",
    "date": date(1900, 1, 1),
    "boolean": False,
}

_AMOUNT_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class Field:
    """A Gold column. ``origin`` lists its Silver sources as ``table.column``; ``default`` is a SQL expression."""

    name: str
    data_type: str
    origin: str = ""
    required: bool = False
    max_length: int | None = None
    refers_to: str | None = None
    default: str | None = None

    @property
    def sources(self) -> list[tuple[str, ...]]:
        """The ``(table, column)`` pair for each source in ``origin``."""
        return [tuple(source.split(".")) for source in self.origin.split()]


@dataclass(frozen=True)
class GoldTable:
    """Definition of a Gold table. The first column is the primary key.

    Attributes:
        name: Name of the table.
        natural_key: Columns that identify a row in the source system.
        fields: The declared columns.
        generated_key: Whether the primary key is a surrogate key.
        null_when: Maps a SQL condition that selects a subtype to the columns that must be null for it.
        bookkeeping: Internal metadata columns that are used by loads and hidden from readers.
        sort_by: Sort order within files, which enables data skipping on filtered reads.
    """

    name: str
    natural_key: tuple[str, ...]
    fields: tuple[Field, ...]
    generated_key: bool = True
    null_when: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    bookkeeping: tuple[Field, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def primary_key(self) -> str:
        """Name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """Names of the declared columns."""
        return [column.name for column in self.fields]

    @property
    def attributes(self) -> list[str]:
        """Names of the attribute columns: those sourced from Silver that are not part of the natural key."""
        return [
            column.name
            for column in self.fields
            if column.origin and column.name not in self.natural_key
        ]


def _key_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _source_field(origin: str, data_type: str, required: bool = False) -> Field:
    return Field(origin.split(".")[1], data_type, origin, required)


def _string_field(origin: str, max_length: int, required: bool = False) -> Field:
    return Field(origin.split(".")[1], "string", origin, required, max_length)


def _foreign_key_field(
    name: str, dimension: str, origin: str, required: bool = False
) -> Field:
    return Field(name, "bigint", origin, required, refers_to=dimension)


_SCD2_FIELDS = (
    Field("effective_date", "date", required=True),
    Field("expiry_date", "date"),
    Field("is_current", "boolean", required=True, default="true"),
)
_SCD1_FIELDS = (Field(SOURCE_DATE, "date"),)

DIM_DATE = GoldTable(
    "dim_date",
    natural_key=("full_date",),
    fields=(
        Field("date_key", "int", required=True),
        Field("full_date", "date", required=True),
        Field("day", "int", required=True),
        Field("month", "int", required=True),
        Field("month_name", "string", required=True, max_length=20),
        Field("quarter", "int", required=True),
        Field("year", "int", required=True),
        Field("weekday_name", "string", required=True, max_length=20),
        Field("is_weekend", "boolean", required=True),
    ),
    generated_key=False,
)

DIM_DRIVER = GoldTable(
    "dim_driver",
    natural_key=("driver_id",),
    fields=(
        _key_field("driver_key"),
        _source_field("driver.driver_id", "bigint", required=True),
        _string_field("driver.first_name", 50),
        _string_field("driver.last_name", 50),
        _string_field("driver.license_number", 50),
        _source_field("driver.license_expiry_date", "date"),
        _string_field("driver.hos_status", 50),
        _string_field("driver.availability", 50),
        _string_field("driver.city", 50),
        _string_field("driver.state", 50),
        *_SCD2_FIELDS,
    ),
    bookkeeping=_SCD1_FIELDS,
)

DIM_VEHICLE = GoldTable(
    "dim_vehicle",
    natural_key=("vehicle_id", "effective_date"),
    fields=(
        _key_field("vehicle_key"),
        _string_field("vehicle.vehicle_id", 20, required=True),
        _string_field("vehicle.vehicle_type", 10),
        _string_field("vehicle.vehicle_status", 50),
        _string_field("vehicle.registration_number", 50),
        _string_field("trucks.engine_type", 50),
        _source_field("trucks.current_mileage_k", "int"),
        _string_field("trailers.trailer_type", 50),
        _source_field("trailers.has_refrigeration", "boolean"),
        _source_field("trailers.capacity_lbs", _AMOUNT_TYPE),
        _source_field("vehicle.last_service_date", "date"),
        _source_field("vehicle.next_service_date", "date"),
        *_SCD2_FIELDS,
    ),
    null_when={
        "vehicle_type = 'Trailer'": ("engine_type", "current_mileage_k"),
        "vehicle_type = 'Truck'": ("trailer_type", "has_refrigeration", "capacity_lbs"),
    },
)

DIM_VEHICLE_SERVICE = GoldTable(
    "dim_vehicle_service",
    natural_key=("service_event_id",),
    fields=(
        _key_field("service_key"),
        _foreign_key_field(
            "vehicle_key", "dim_vehicle", "service_event.vehicle_id", required=True
        ),
        _source_field("service_event.service_event_id", "bigint", required=True),
        _source_field("service_event.service_date", "timestamp"),
        _string_field("service_event.service_type", 50),
        _string_field("service_event.event_description", 200),
        _string_field("service_event.outcome", 50),
        _source_field("service_event.mechanic_cost_usd", _AMOUNT_TYPE),
    ),
    sort_by=("vehicle_key",),
)

DIM_CLIENT = GoldTable(
    "dim_client",
    natural_key=("client_id",),
    fields=(
        _key_field("client_key"),
        _source_field("client.client_id", "bigint", required=True),
        _string_field("client.company_name", 100),
        _string_field("client.point_of_contact", 100),
        _string_field("client.billing_address", 100),
        *_SCD2_FIELDS,
    ),
    bookkeeping=_SCD1_FIELDS,
)

DIM_CARRIER = GoldTable(
    "dim_carrier",
    natural_key=("carrier_id",),
    fields=(
        _key_field("carrier_key"),
        _source_field("third_party_carrier.carrier_id", "bigint", required=True),
        _string_field("third_party_carrier.carrier_name", 100),
        _string_field("third_party_carrier.point_of_contact", 100),
        _string_field("third_party_carrier.compliance_status", 50),
        *_SCD2_FIELDS,
    ),
    bookkeeping=_SCD1_FIELDS,
)

DIM_LOCATION = GoldTable(
    "dim_location",
    natural_key=("full_address",),
    fields=(
        _key_field("location_key"),
        Field(
            "full_address",
            "string",
            "shipment.pickup_point shipment.delivery_point",
            True,
            200,
        ),
        Field("city", "string", max_length=100),
        Field("state", "string", max_length=100),
        Field("zip_code", "string", max_length=10),
    ),
)

FACT_SHIPMENTS = GoldTable(
    "fact_shipments",
    natural_key=("shipment_id",),
    fields=(
        _key_field("shipment_key"),
        _foreign_key_field("driver_key", "dim_driver", "dispatch.driver_id"),
        _foreign_key_field("vehicle_key", "dim_vehicle", "dispatch.truck_id"),
        _foreign_key_field(
            "client_key", "dim_client", "tender.client_id", required=True
        ),
        _foreign_key_field(
            "carrier_key", "dim_carrier", "brokered_shipment.carrier_id"
        ),
        _foreign_key_field(
            "pickup_location_key",
            "dim_location",
            "shipment.pickup_point",
            required=True,
        ),
        _foreign_key_field(
            "delivery_location_key",
            "dim_location",
            "shipment.delivery_point",
            required=True,
        ),
        Field(
            "delivery_date_key",
            "int",
            "shipment.delivery_date",
            required=True,
            refers_to="dim_date",
        ),
        _source_field("shipment.shipment_id", "bigint", required=True),
        Field(
            "tender_id", "bigint", "shipment.tender_id tender.tender_id", required=True
        ),
        Field(
            "shipment_type",
            "string",
            "internal_shipment.internal_shipment_id brokered_shipment.brokered_shipment_id",
            required=True,
            max_length=20,
        ),
        _string_field("shipment.delivery_status", 50),
        _string_field("shipment.temp_requirements", 50),
        _source_field("shipment.distance_miles", _AMOUNT_TYPE),
        _source_field("tender.weight_lbs", _AMOUNT_TYPE),
        _source_field("internal_shipment.fuel_cost_usd", _AMOUNT_TYPE),
        _source_field("brokered_shipment.rate_usd", _AMOUNT_TYPE),
        _source_field("brokered_shipment.profit_margin_usd", _AMOUNT_TYPE),
        Field(
            "etl_load_timestamp",
            "timestamp",
            required=True,
            default="current_timestamp()",
        ),
    ),
    null_when={
        "shipment_type = 'Internal'": ("carrier_key", "rate_usd", "profit_margin_usd"),
        "shipment_type = 'Brokered'": ("driver_key", "vehicle_key", "fuel_cost_usd"),
    },
    # Flags shipments that reference a late-arriving dimension member: a driver, truck or carrier not yet loaded.
    bookkeeping=(Field("awaits_member", "boolean"),),
    sort_by=("shipment_id",),
)

GOLD_TABLES = {
    table.name: table
    for table in (
        DIM_DATE,
        DIM_DRIVER,
        DIM_VEHICLE,
        DIM_VEHICLE_SERVICE,
        DIM_CLIENT,
        DIM_CARRIER,
        DIM_LOCATION,
        FACT_SHIPMENTS,
    )
}

"""Definitions of the twelve source feeds: raw-to-Silver column mappings and data quality rules.

Cleaning, rule reports, audits, lineage and the data dictionary are all driven by these definitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from haulhouse.model import vocabulary as words
from haulhouse.operators.mapping import (
    DATE,
    DECIMAL,
    EMAIL,
    FLAG,
    ID,
    IDENTIFIER,
    INTEGER,
    TEXT,
    TIMESTAMP,
    TITLE,
    MappingEntry,
    apply_mapping,
    standardize_to,
)
from haulhouse.operators.rules import (
    RuleAction,
    QualityRule,
    apply_rules,
    require_min_year,
    require_non_negative,
    require_positive,
    required,
)
from haulhouse.sources.tables import LOAD_DATE


@dataclass(frozen=True)
class Feed:
    """Definition of a raw feed and its Silver table.

    Attributes:
        name: Name of both the dataset and the table.
        key: Silver columns that are expected to uniquely identify a row.
        mapping: Ordered Silver columns, each with its raw source column and description.
        rules: Row-level data quality rules, applied to the raw rows in order.
        parents: Maps each Silver foreign key column to the feed it references.
        unused: Raw columns that are retained in Bronze but excluded from Silver.
        report_duplicates: Whether duplicate raw keys are counted in the rule report.
        same_as_parent: Maps each column that should match its parent row to the foreign key to join on.
    """

    name: str
    key: tuple[str, ...]
    mapping: tuple[MappingEntry, ...]
    rules: tuple[QualityRule, ...]
    parents: Mapping[str, str] = field(default_factory=dict)
    unused: tuple[str, ...] = ()
    report_duplicates: bool = False
    same_as_parent: Mapping[str, str] = field(default_factory=dict)

    @property
    def raw_columns(self) -> dict[str, str]:
        """The raw schema: numeric IDs are ``bigint`` and all other columns are ``string``."""
        mapped_types = {
            entry.source: "bigint" if entry.transform is ID else "string"
            for entry in self.mapping
        }
        return mapped_types | dict.fromkeys(self.unused, "string")

    @property
    def columns(self) -> dict[str, str]:
        """The Silver schema, as a mapping of column name to data type."""
        return {entry.target: entry.transform.data_type for entry in self.mapping}

    def deciding(self, *target_columns: str) -> list[str]:
        """Return the Silver columns needed to resolve ``target_columns`` when deduplicating by key and day.

        Ties are broken in column order, so columns after the last target column cannot affect its value.
        """
        column_names = list(self.columns)
        return column_names[: max(map(column_names.index, target_columns)) + 1]

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Transform raw batch or streaming rows into Silver rows, preserving ``load_date``."""
        return apply_mapping(
            apply_rules(raw_df, self.rules), self.mapping, carry=[LOAD_DATE]
        )


VEHICLE = Feed(
    "vehicle",
    key=("vehicle_id",),
    mapping=(
        MappingEntry(
            "vehicle_id",
            IDENTIFIER,
            "vehicle_id",
            "Fleet number of a truck or trailer.",
        ),
        MappingEntry(
            "registration_number",
            TEXT,
            "registration_number",
            "Registration; no two should share one.",
        ),
        MappingEntry(
            "last_service_date",
            TIMESTAMP,
            "last_service_date",
            "Most recent workshop visit, if any.",
        ),
        MappingEntry(
            "next_service_date",
            TIMESTAMP,
            "next_service_date",
            "When the workshop expects it back.",
        ),
        MappingEntry(
            "v_status",
            standardize_to(words.VEHICLE_STATUS),
            "vehicle_status",
            "Whether it is fit for the road.",
        ),
        MappingEntry(
            "v_type",
            standardize_to(words.VEHICLE_TYPE),
            "vehicle_type",
            "Tells which detail feed applies.",
        ),
    ),
    rules=(required("vehicle_id"),),
)

TRUCKS = Feed(
    "trucks",
    key=("truck_id",),
    mapping=(
        MappingEntry("truck_id", IDENTIFIER, "truck_id", "Fleet number of the truck."),
        MappingEntry(
            "license_plate", IDENTIFIER, "license_plate", "What its number plate reads."
        ),
        MappingEntry(
            "engine_type",
            standardize_to(words.ENGINE_TYPE),
            "engine_type",
            "What it runs on.",
        ),
        MappingEntry(
            "current_mileage",
            INTEGER,
            "current_mileage_k",
            "Thousands of miles driven so far.",
        ),
        MappingEntry(
            "truck_id",
            IDENTIFIER,
            "vehicle_id",
            "The fleet number again, for joining to vehicle.",
        ),
    ),
    rules=(
        required("truck_id"),
        require_non_negative("current_mileage", RuleAction.NULLIFY),
    ),
    parents={"vehicle_id": "vehicle"},
)

TRAILERS = Feed(
    "trailers",
    key=("trailer_id",),
    mapping=(
        MappingEntry(
            "trailer_id", IDENTIFIER, "trailer_id", "Fleet number of the trailer."
        ),
        MappingEntry("capacity", DECIMAL, "capacity_lbs", "Pounds that it may carry."),
        MappingEntry(
            "trailer_type",
            standardize_to(words.TRAILER_TYPE),
            "trailer_type",
            "How it is built.",
        ),
        MappingEntry(
            "refrigeration",
            FLAG,
            "has_refrigeration",
            "True if it can keep a load cold.",
        ),
        MappingEntry(
            "trailer_id",
            IDENTIFIER,
            "vehicle_id",
            "The fleet number again, for joining to vehicle.",
        ),
    ),
    rules=(required("trailer_id"), require_positive("capacity", RuleAction.NULLIFY)),
    parents={"vehicle_id": "vehicle"},
)

SERVICE_EVENT = Feed(
    "service_event",
    key=("service_event_id",),
    mapping=(
        MappingEntry(
            "service_event_id", ID, "service_event_id", "Number of the workshop visit."
        ),
        MappingEntry(
            "service_date", TIMESTAMP, "service_date", "When the work was done."
        ),
        MappingEntry(
            "service_type",
            standardize_to(words.SERVICE_TYPE),
            "service_type",
            "The kind of work.",
        ),
        MappingEntry(
            "description", TEXT, "event_description", "The mechanic's remarks."
        ),
        MappingEntry(
            "outcome",
            standardize_to(words.SERVICE_OUTCOME),
            "outcome",
            "Whether the vehicle could leave.",
        ),
        MappingEntry(
            "mechanic_cost",
            DECIMAL,
            "mechanic_cost_usd",
            "The workshop's bill in dollars.",
        ),
        MappingEntry(
            "vehicle_id", IDENTIFIER, "vehicle_id", "The vehicle that was worked on."
        ),
    ),
    rules=(
        required("service_event_id"),
        require_non_negative("mechanic_cost", RuleAction.DROP),
    ),
    parents={"vehicle_id": "vehicle"},
)

DRIVER = Feed(
    "driver",
    key=("driver_id",),
    mapping=(
        MappingEntry("driver_id", ID, "driver_id", "Staff number."),
        MappingEntry("first_name", TEXT, "first_name", "Given name."),
        MappingEntry("last_name", TEXT, "last_name", "Family name."),
        MappingEntry(
            "license_number",
            IDENTIFIER,
            "license_number",
            "Number on the driving licence.",
        ),
        MappingEntry(
            "license_expiry_date",
            DATE,
            "license_expiry_date",
            "Last day on which the licence is valid.",
        ),
        MappingEntry(
            "hos",
            standardize_to(words.COMPLIANCE),
            "hos_status",
            "Whether the limits on driving hours are kept.",
        ),
        MappingEntry(
            "phone", TEXT, "phone", "Telephone, in the layout it was sent in."
        ),
        MappingEntry("email", EMAIL, "email", "E-mail address, not validated."),
        MappingEntry("address", TEXT, "address", "Street of residence."),
        MappingEntry("city", TITLE, "city", "City of residence."),
        MappingEntry("state", TEXT, "state", "State of residence."),
        MappingEntry(
            "zip",
            INTEGER,
            "zip_code",
            "Postal code as a number, so without leading zeros.",
        ),
        MappingEntry(
            "availability",
            standardize_to(words.AVAILABILITY),
            "availability",
            "Whether they can take a load.",
        ),
    ),
    rules=(
        required("driver_id"),
        require_min_year("license_expiry_date", 2000, RuleAction.FLAG),
    ),
)

CLIENT = Feed(
    "client",
    key=("client_id",),
    mapping=(
        MappingEntry(
            "client_id", ID, "client_id", "Account number; a firm may hold several."
        ),
        MappingEntry(
            "company_name", TEXT, "company_name", "The firm that holds the account."
        ),
        MappingEntry(
            "point_of_contact", TEXT, "point_of_contact", "Whom to ask for there."
        ),
        MappingEntry(
            "phone", TEXT, "phone", "Telephone, in the layout it was sent in."
        ),
        MappingEntry("email", EMAIL, "email", "E-mail address, not validated."),
        MappingEntry("billing_address", TEXT, "billing_address", "Where invoices go."),
    ),
    rules=(required("client_id"),),
    unused=("fax",),
)

THIRD_PARTY_CARRIER = Feed(
    "third_party_carrier",
    key=("carrier_id",),
    mapping=(
        MappingEntry("carrier_id", ID, "carrier_id", "Number of the outside carrier."),
        MappingEntry("carrier_name", TEXT, "carrier_name", "Its trading name."),
        MappingEntry(
            "point_of_contact", TEXT, "point_of_contact", "Whom to ask for there."
        ),
        MappingEntry(
            "phone", TEXT, "phone", "Telephone, in the layout it was sent in."
        ),
        MappingEntry("email", EMAIL, "email", "E-mail address, not validated."),
        MappingEntry(
            "compliance_status",
            standardize_to(words.COMPLIANCE),
            "compliance_status",
            "Its legal standing.",
        ),
    ),
    rules=(required("carrier_id"),),
)

TENDER = Feed(
    "tender",
    key=("tender_id",),
    mapping=(
        MappingEntry("tender_id", ID, "tender_id", "Number of the client's order."),
        MappingEntry(
            "product_description",
            TEXT,
            "product_description",
            "The goods, in the client's words.",
        ),
        MappingEntry(
            "pickup_location",
            TEXT,
            "pickup_location",
            "Where the goods are to be collected.",
        ),
        MappingEntry(
            "dropoff_location", TEXT, "dropoff_location", "Where the goods are to go."
        ),
        MappingEntry(
            "expected_delivery_date",
            TIMESTAMP,
            "expected_delivery_date",
            "The promised arrival.",
        ),
        MappingEntry(
            "temp_requirements",
            standardize_to(words.TEMPERATURE),
            "temp_requirements",
            "The cooling ordered.",
        ),
        MappingEntry("weight", DECIMAL, "weight_lbs", "Pounds of goods."),
        MappingEntry("distance", DECIMAL, "distance_miles", "Miles as planned."),
        MappingEntry("client_id", ID, "client_id", "The account that ordered."),
    ),
    rules=(
        required("tender_id"),
        require_positive("weight", RuleAction.DROP),
        require_positive("distance", RuleAction.DROP),
    ),
    parents={"client_id": "client"},
    unused=("po_number",),
)

SHIPMENT = Feed(
    "shipment",
    key=("shipment_id",),
    mapping=(
        MappingEntry("shipment_id", ID, "shipment_id", "Number of the load."),
        MappingEntry(
            "pickup_point", TEXT, "pickup_point", "Where the load is collected."
        ),
        MappingEntry(
            "delivery_point", TEXT, "delivery_point", "Where the load is handed over."
        ),
        MappingEntry(
            "delivery_status",
            standardize_to(words.DELIVERY_STATUS),
            "delivery_status",
            "How far it has got.",
        ),
        MappingEntry(
            "delivery_date",
            TIMESTAMP,
            "delivery_date",
            "Arrival: planned at first, later as it happened.",
        ),
        MappingEntry(
            "temp_requirements",
            standardize_to(words.TEMPERATURE),
            "temp_requirements",
            "The cooling en route.",
        ),
        MappingEntry(
            "assigned_driver_id",
            ID,
            "assigned_driver_id",
            "Who is planned to drive, if anyone.",
        ),
        MappingEntry("distance", DECIMAL, "distance_miles", "Miles as driven."),
        MappingEntry("tender_id", ID, "tender_id", "The order that the load serves."),
    ),
    rules=(require_positive("distance", RuleAction.DROP),),
    parents={"tender_id": "tender"},
    report_duplicates=True,
    same_as_parent={"temp_requirements": "tender_id"},
)

INTERNAL_SHIPMENT = Feed(
    "internal_shipment",
    key=("internal_shipment_id",),
    mapping=(
        MappingEntry(
            "internal_shipment_id",
            ID,
            "internal_shipment_id",
            "A load hauled by the own fleet.",
        ),
        MappingEntry(
            "fuel_costs", DECIMAL, "fuel_cost_usd", "Dollars spent on fuel for it."
        ),
    ),
    rules=(require_non_negative("fuel_costs", RuleAction.DROP),),
    parents={"internal_shipment_id": "shipment"},
)

BROKERED_SHIPMENT = Feed(
    "brokered_shipment",
    key=("brokered_shipment_id",),
    mapping=(
        MappingEntry(
            "brokered_shipment_id",
            ID,
            "brokered_shipment_id",
            "A load given to an outside carrier.",
        ),
        MappingEntry(
            "b_status",
            standardize_to(words.BROKERED_STATUS),
            "brokered_status",
            "Progress, as the carrier says.",
        ),
        MappingEntry(
            "profit_margin",
            DECIMAL,
            "profit_margin_usd",
            "Dollars earned; negative for a loss.",
        ),
        MappingEntry("rate", DECIMAL, "rate_usd", "The price in dollars."),
        MappingEntry("carrier_id", ID, "carrier_id", "The carrier that hauls it."),
    ),
    rules=(
        require_non_negative("profit_margin", RuleAction.FLAG),
        require_positive("rate", RuleAction.DROP),
    ),
    parents={"brokered_shipment_id": "shipment", "carrier_id": "third_party_carrier"},
)

DISPATCH = Feed(
    "dispatch",
    key=("shipment_id", "driver_id", "truck_id"),
    mapping=(
        MappingEntry("shipment_id", ID, "shipment_id", "The own-fleet load."),
        MappingEntry("driver_id", ID, "driver_id", "Someone who drives it."),
        MappingEntry("truck_id", IDENTIFIER, "truck_id", "The truck that they use."),
        MappingEntry(
            "trailer_id", IDENTIFIER, "trailer_id", "The trailer behind it, if any."
        ),
    ),
    rules=(required("shipment_id"), required("driver_id"), required("truck_id")),
    parents={
        "shipment_id": "internal_shipment",
        "driver_id": "driver",
        "truck_id": "trucks",
        "trailer_id": "trailers",
    },
    report_duplicates=True,
)

FEEDS = {
    feed.name: feed
    for feed in (
        VEHICLE,
        TRUCKS,
        TRAILERS,
        SERVICE_EVENT,
        DRIVER,
        CLIENT,
        THIRD_PARTY_CARRIER,
        TENDER,
        SHIPMENT,
        INTERNAL_SHIPMENT,
        BROKERED_SHIPMENT,
        DISPATCH,
    )
}

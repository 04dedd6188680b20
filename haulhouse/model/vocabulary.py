"""Allowed values for categorical columns, and the aliases that source systems use for them."""

from haulhouse.functions.text import Vocabulary

VEHICLE_STATUS = Vocabulary(
    ("Active", "Dormant", "Parked", "UnderMaintenance"),
    {"Undermaintainence": "UnderMaintenance"},
)
VEHICLE_TYPE = Vocabulary(("Truck", "Trailer"))
ENGINE_TYPE = Vocabulary(("Diesel", "Gasoline", "Electric"))
TRAILER_TYPE = Vocabulary(("Flatbed", "Dryvan", "Lowboy", "Stepdeck"))
SERVICE_TYPE = Vocabulary(
    ("Repair", "Maintenance", "Tires", "Replace_Part"), {"Maintainence": "Maintenance"}
)
SERVICE_OUTCOME = Vocabulary(
    ("Ready_for_Dispatch", "Under_Maintenance"),
    {"Under_Maintainence": "Under_Maintenance"},
)
COMPLIANCE = Vocabulary(("Compliant", "Non-Compliant"))
AVAILABILITY = Vocabulary(("Available", "Unavailable"))
TEMPERATURE = Vocabulary(
    ("Ambient", "Frozen", "Deep Frozen", "Controlled Cool"),
    {"Deep_Frozen": "Deep Frozen", "Controlled_Cool": "Controlled Cool"},
)
DELIVERY_STATUS = Vocabulary(
    ("Delivered", "Pending", "In_Transit"), {"In Transit": "In_Transit"}
)
BROKERED_STATUS = Vocabulary(("Delivered", "Pending"))

# Temperatures that require a refrigerated trailer.
COLD_CHAIN_TEMPERATURES = ("Frozen", "Deep Frozen", "Controlled Cool")
# Statuses of shipments that have not been delivered yet.
UNDELIVERED_STATUSES = ("Pending", "In_Transit")

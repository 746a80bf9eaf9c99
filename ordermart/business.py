"""Business constants: order statuses, weight and price bands, regions and the valid order date range."""

from datetime import date

from ordermart.functions.values import Bands

# Valid order statuses, as written by the source systems.
ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)

# Cleaned statuses: the one that counts toward revenue, and the terminal statuses of undelivered orders.
DELIVERED = "Delivered"
UNFULFILLED_STATUSES = ("Canceled", "Unavailable")

# Fallback labels for a missing product category and for a state outside the known regions.
UNKNOWN_CATEGORY = "Unknown"
OTHER_REGION = "Other"

# Placeholder person id shared by all guest checkouts; it does not identify a real person.
GUEST_PERSON_ID = "0" * 32

# Bands for product weight in grams and for item price excluding freight.
WEIGHT_BANDS = Bands({"Light": 500, "Medium": 5000}, top="Heavy")
PRICE_BANDS = Bands({"Budget": 50, "Mid-Range": 200, "Premium": 500}, top="Luxury")

# The date range in which the shop operated; purchase dates outside it are implausible.
FIRST_ORDER_DATE = date(2016, 1, 1)
LAST_ORDER_DATE = date(2018, 12, 31)
ORDER_DATE_END_EXCLUSIVE = date(2019, 1, 1)

# State codes for Brazil's five regions, used when no lookup table is supplied.
REGION_STATES = {
    "Central-West": ("DF", "GO", "MS", "MT"),
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "South": ("PR", "RS", "SC"),
    "Southeast": ("ES", "MG", "RJ", "SP"),
}

"""Column names for the twenty booking fields in each data layer."""

# Maps the known CSV headers, in export order, to their column names in strict cleaning.
STRICT_NAME_BY_HEADER = {
    "Date": "date",
    "Time": "time",
    "Booking ID": "booking_id",
    "Booking Status": "booking_status",
    "Customer ID": "customer_id",
    "Vehicle Type": "vehicle_type",
    "Pickup Location": "pickup_location",
    "Drop Location": "drop_location",
    "Avg VTAT": "avg_vtat_min",
    "Avg CTAT": "avg_ctat_min",
    "Cancelled Rides by Customer": "cancelled_by_customer",
    "Reason for cancelling by Customer": "customer_cancel_reason",
    "Cancelled Rides by Driver": "cancelled_by_driver",
    "Driver Cancellation Reason": "driver_cancel_reason",
    "Incomplete Rides": "incomplete_ride",
    "Incomplete Rides Reason": "incomplete_reason",
    "Booking Value": "booking_value",
    "Ride Distance": "ride_distance_km",
    "Driver Ratings": "driver_ratings",
    "Customer Rating": "customer_rating",
}

STRICT_FIELDS = tuple(STRICT_NAME_BY_HEADER.values())
GENERIC_FIELDS = tuple(
    header.lower().replace(" ", "_") for header in STRICT_NAME_BY_HEADER
)

# The raw and staged booking tables use the generic names, except for the date and the time.
TABLE_FIELDS = ("booking_date", "booking_time", *GENERIC_FIELDS[2:])

# VTAT is the vehicle's time to reach the pickup and CTAT is the trip duration, both in minutes.
MEASURES = (
    "avg_vtat",
    "avg_ctat",
    "booking_value",
    "ride_distance",
    "driver_ratings",
    "customer_rating",
)
FLAGS = ("cancelled_rides_by_customer", "cancelled_rides_by_driver", "incomplete_rides")
TEXT_FIELDS = (
    "booking_id",
    "booking_status",
    "customer_id",
    "vehicle_type",
    "pickup_location",
    "drop_location",
    "reason_for_cancelling_by_customer",
    "driver_cancellation_reason",
    "incomplete_rides_reason",
)
LABELS = ("booking_status", "vehicle_type", "pickup_location", "drop_location")

TABLE_TO_STRICT = dict(zip(TABLE_FIELDS, STRICT_FIELDS))
TABLE_TO_GENERIC = dict(zip(TABLE_FIELDS, GENERIC_FIELDS))

UNKNOWN = "unknown"

"""Schemas of the stored star schema and of the two JSON feeds."""

from pyspark.sql import types as T

STRING_ARRAY = T.ArrayType(T.StringType())

OPEN_HOURS = T.ArrayType(
    T.StructType([T.StructField("hours", T.StringType()), T.StructField("days", T.StringType())])
)

VISIT_ELEMENT = T.StructType(
    [
        T.StructField("place_id", T.StringType()),
        T.StructField("rest_rating", T.StringType()),
        T.StructField("food_rating", T.StringType()),
        T.StructField("service_rating", T.StringType()),
        T.StructField("sales_amount", T.FloatType()),
        T.StructField("visit_date", T.StringType()),
    ]
)

PLACE_INTERACTIONS = T.ArrayType(VISIT_ELEMENT)

# The seventeen free-text diner attributes, in table order.
PROFILE_ATTRIBUTES = [
    "latitude",
    "longitude",
    "smoker",
    "drink_level",
    "dress_preference",
    "ambience",
    "transport",
    "marital_status",
    "hijos",
    "birth_year",
    "interest",
    "personality",
    "religion",
    "activity",
    "weight",
    "budget",
    "height",
]

RESTAURANT_COLUMNS = ["place_id", "served_cuisines", "accepted_payments", "open_hours", "parking_types"]

RESTAURANT_PROFILES = T.StructType(
    [
        T.StructField("place_id", T.StringType()),
        T.StructField("served_cuisines", STRING_ARRAY),
        T.StructField("accepted_payments", STRING_ARRAY),
        T.StructField("open_hours", OPEN_HOURS),
        T.StructField("parking_types", STRING_ARRAY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DINER_COLUMNS = ["user_id", *PROFILE_ATTRIBUTES, "payment_methods", "fav_cuisines"]

DINER_PROFILES = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in PROFILE_ATTRIBUTES]
    + [
        T.StructField("payment_methods", STRING_ARRAY),
        T.StructField("fav_cuisines", STRING_ARRAY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

VISIT_COLUMNS = [
    "user_id",
    "place_id",
    "rest_rating",
    "food_rating",
    "service_rating",
    "sales_amount",
    "visit_date",
    "visit_day",
    "loaded_at",
]

VISIT_FACTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("rest_rating", T.StringType()),
        T.StructField("food_rating", T.StringType()),
        T.StructField("service_rating", T.StringType()),
        T.StructField("sales_amount", T.FloatType()),
        T.StructField("visit_date", T.StringType()),
        T.StructField("visit_day", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "restaurant_profiles": RESTAURANT_PROFILES,
    "diner_profiles": DINER_PROFILES,
    "visit_facts": VISIT_FACTS,
}

# Where a stream found a dimension row: stored beside the table's columns, so
# that an older line that arrives late does not replace a newer one.
ORIGIN = T.StructType([T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.LongType())])

TABLE_KEYS = {"restaurant_profiles": "place_id", "diner_profiles": "user_id"}

# Parsed feed lines: the table columns without loaded_at, plus the line number.
RESTAURANT_FEED = T.StructType(
    [f for f in RESTAURANT_PROFILES.fields if f.name != "loaded_at"]
    + [T.StructField("line_no", T.LongType())]
)

DINER_FEED = T.StructType(
    [f for f in DINER_PROFILES.fields if f.name != "loaded_at"]
    + [T.StructField("place_interactions", PLACE_INTERACTIONS), T.StructField("line_no", T.LongType())]
)

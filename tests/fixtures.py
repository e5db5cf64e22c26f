"""A small star schema built in memory, with the awkward cases the reports must handle.

P1 serves two cuisines and ties with P2; P5 has no visits; P6 serves nothing;
P9 is visited but has no profile. U1 has two favourites (only the first
counts), U2 has visited every candidate, U3 has an empty list, U4 likes a
cuisine nobody serves. U3's two visits are exact copies, and U4's visits are
21 s, 21 s and 1 s apart.
"""

from __future__ import annotations

import datetime as dt

from visit_analytics.schema import DINER_PROFILES, RESTAURANT_PROFILES, VISIT_FACTS, PROFILE_ATTRIBUTES
from visit_analytics.sources.tables import StarSchema

LOADED = dt.datetime(2020, 5, 12, 2, 0)

PLACES = [
    ("P1", ["Mexican", "Bar"]),
    ("P2", ["Mexican"]),
    ("P3", ["Mexican"]),
    ("P4", ["Bar"]),
    ("P5", ["Thai"]),
    ("P6", []),
]

DINERS = [
    ("U1", ["Mexican", "Bar"]),
    ("U2", ["Bar"]),
    ("U3", []),
    ("U4", ["Korean"]),
]

VISITS = [
    ("U1", "P1", "2", 30.0, "2020-05-10 08:00:00"),
    ("U1", "P2", "1", 50.0, "2020-05-10 10:00:00"),
    ("U1", "P1", "1", 20.0, "2020-05-10 15:00:00"),
    ("U2", "P3", "2", 10.0, "2020-05-09 23:00:00"),
    ("U2", "P4", "0", 40.0, "2020-05-10 12:00:00"),
    ("U2", "P1", "2", 99.0, "2020-05-11 00:00:00"),
    ("U3", "P6", "1", 5.0, "2020-05-10 09:00:00"),
    ("U3", "P6", "1", 5.0, "2020-05-10 09:00:00"),
    ("U4", "P9", "2", 1.0, "2020-05-10 07:00:00"),
    ("U4", "P9", "2", 1.0, "2020-05-10 07:00:21"),
    ("U4", "P9", "2", 1.0, "2020-05-10 07:00:42"),
    ("U4", "P9", "2", 1.0, "2020-05-10 07:00:43"),
]


def golden_star(spark) -> StarSchema:
    restaurants = spark.createDataFrame(
        [(p, c, ["cash"], [("08:00-22:00", "Mon")], ["none"], LOADED) for p, c in PLACES],
        RESTAURANT_PROFILES,
    )
    diners = spark.createDataFrame(
        [(u, *["x"] * len(PROFILE_ATTRIBUTES), ["cash"], f, LOADED) for u, f in DINERS],
        DINER_PROFILES,
    )
    visits = spark.createDataFrame(
        [(u, p, r, r, r, a, t, t[:10], LOADED) for u, p, r, a, t in VISITS], VISIT_FACTS
    )
    return StarSchema(restaurants, diners, visits)

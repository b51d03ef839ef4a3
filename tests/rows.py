"""Small raw exports built by the tests, including awkward rows (zeros, NULLs, a renamed campaign)."""

from __future__ import annotations

import datetime as dt

from admart.operators.conform import stage_facebook, stage_google, stage_tiktok, unify
from admart.schemas import RAW_SCHEMAS

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)

FACEBOOK = [
    (D1, "f1", "Brand", "s1", "Set 1", 1000, 50, 100.0, 5, 400, 0.05, 800, 1.25),
    (D1, "f1", "Brand", "s2", "Set 2", 3000, 30, 60.0, 0, 0, 0.01, 1500, 2.0),
    (D2, "f1", "Brand v2", "s1", "Set 1", 0, 0, 0.0, 0, 0, None, 0, None),
]
GOOGLE = [
    (D1, "x1", "Launch", "a1", "Exact", 2000, 100, 200.0, 10, 800.0, 8, 0.75),
    (D3, "x1", "Launch", "a1", "Exact", 500, 0, 0.0, 0, 50.0, 4, 0.25),
]
TIKTOK = [
    (D1, "x1", "Launch", "t1", "Broad", 10000, 200, 150.0, 6, 8000, 6000, 4000, 2000, 1000, 300, None, 20),
    (D2, "x1", "Launch", "t1", "Broad", 10000, 40, 50.0, 4, 0, 0, 0, 0, 0, None, None, None),
]


def raw_frames(spark, facebook=FACEBOOK, google=GOOGLE, tiktok=TIKTOK):
    return {
        "facebook": spark.createDataFrame(facebook, RAW_SCHEMAS["facebook_ads"]),
        "google": spark.createDataFrame(google, RAW_SCHEMAS["google_ads"]),
        "tiktok": spark.createDataFrame(tiktok, RAW_SCHEMAS["tiktok_ads"]),
    }


def golden_mart(spark, **kw):
    raw = raw_frames(spark, **kw)
    return unify(stage_facebook(raw["facebook"]), stage_google(raw["google"]), stage_tiktok(raw["tiktok"]))

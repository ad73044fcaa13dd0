"""Business parameters and fixed labels used by the jobs.

Every threshold is a default that a caller may override per call.
"""

from __future__ import annotations

import datetime as _dt

# Sales period of the chain's fiscal year; the calendar dimension covers it
# with margins before and after.
PERIOD_START = _dt.date(2024, 4, 1)
PERIOD_END = _dt.date(2025, 3, 31)
CALENDAR_DAYS_BEFORE = 30
CALENDAR_DAYS_AFTER = 15

# Year from which customer age is computed.
AGE_YEAR = 2026

# Months in the sales history; monthly rates divide by this constant.
MONTHS = 12

# Months of demand that stock and open orders should cover.
COVER_MONTHS = 2

# A product that sold at most this many units is dead stock.
DEAD_UNITS = 5

# A list margin below this percentage is a thin margin.
THIN_MARGIN_PCT = 25

# A product is a fast mover when it sells more than this many units per month.
FAST_MOVER_RATE = 2

# Spend from which a member counts as a big spender.
BIG_SPENDER = 1_000_000

# Repeat-rate uplift, in percentage points, for the what-if estimate.
REPEAT_UPLIFT_POINTS = 5

# Clearance discounts and supplier cost cuts for the what-if estimates, in %.
CLEARANCE_DISCOUNTS = (30, 50)
COST_CUTS = (5, 10)

# The channel value that means a physical store sale.
OFFLINE_CHANNEL = "offline"

# Store names carry the chain's name as prefix; display names drop it.
STORE_PREFIX = "Lumen "

# Store type of ordinary branches.
REGULAR_STORE = "regular"

# Sizes in display order.
SIZE_ORDER = ("S", "M", "L", "XL", "All Size")

# Member tiers in display order.
TIER_ORDER = ("Bronze", "Silver", "Gold")

# Label for a missing customer attribute.
UNKNOWN = "Unknown"

# Shopping events of the peak months, by month number.
PEAK_EVENTS = {3: "Ramadan", 4: "Eid", 11: "11.11 sale", 12: "12.12 sale"}

# Months of the holiday season in the calendar dimension.
HOLIDAY_MONTHS = (3, 4, 11, 12)

# Age bands: (label, lowest age); 'Unknown' when the birth year is missing.
AGE_BANDS = (("<20", None), ("20-29", 20), ("30-39", 30), ("40-49", 40), ("50+", 50))

# Basket-count bins of the member frequency histogram.
FREQUENCY_BINS = ("1", "2", "3", "4", "5+")

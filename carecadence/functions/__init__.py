"""Column expressions: JSON scalars, dates and weeks, contact clean-up.

All are built from Spark built-ins, so they run inside whole-stage codegen
without Python on the executors.
"""
from carecadence.functions.dates import (
    day_of_week,
    local_date,
    parse_day,
    utc_date,
    weeks_between,
)
from carecadence.functions.json import json_scalar

__all__ = [
    
    "day_of_week", "local_date", "parse_day", "utc_date", "weeks_between",
    "json_scalar",
]

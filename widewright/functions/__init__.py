"""Column expressions shared by the jobs: codes, names, dates, CSV fields."""
from widewright.functions.dates import date_text_problem, in_year, iso_date
from widewright.functions.text import code, nfc, normalized_name, strip_ws

__all__ = [
    "code",
    "date_text_problem",
    "in_year",
    "iso_date",
    "nfc",
    "normalized_name",
    "strip_ws",
]

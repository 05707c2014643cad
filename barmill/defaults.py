"""Default dates for the built-in queries. The underlying operators take dates as arguments."""

from datetime import date

# Report start date; earlier bars are only used to look up previous closes.
FIRST_REPORT_DAY = date(2022, 4, 20)

# The last day whose data is considered complete.
AS_OF_DAY = date(2022, 7, 31)

# Models are trained on data before this date and forecast from this date onward.
FIRST_FORECAST_DAY = date(2022, 7, 1)

# Bars that arrived before this date form the corrected table's initial load; the rest are merged.
SECOND_LOAD_DAY = date(2022, 7, 1)

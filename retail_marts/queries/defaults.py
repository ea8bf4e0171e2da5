"""Default business dates and reporting periods for the queries."""

from datetime import date

from retail_marts.periods import Period, Pilot

TODAY = date(2025, 6, 30)
LAST_30_DAYS = Period.looking_back(TODAY)
LATEST_MONTH = Period(date(2025, 6, 1), TODAY)
LATEST_QUARTER = Period(date(2025, 4, 1), TODAY)
LAST_TWO_YEARS = Period(date(2023, 7, 1), TODAY)

# Exports with an earlier received date are late-arriving: they land in the inbox after the first ingestion run.
FIRST_INBOX_DAY = date(2025, 7, 2)

# The updated web shop went live on 28 May.
SITE_PILOT = Pilot(
    before=Period(date(2025, 4, 28), date(2025, 5, 27)),
    after=Period(date(2025, 5, 28), date(2025, 6, 28)),
)

"""Default dates and timestamps shared across plans. Naive datetimes are in UTC."""

from datetime import date, datetime

TODAY = date(2024, 1, 30)
END_OF_SILVER = datetime(2024, 1, 30, 9)
LOAD_TIME = datetime(2024, 1, 30, 12, 30)
END_OF_BRONZE = datetime(2024, 1, 31, 21)
END_OF_FEED = datetime(2024, 2, 2, 15)

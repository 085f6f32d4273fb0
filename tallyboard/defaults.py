"""Default reporting periods and business rules for jobs."""

from datetime import date, datetime
from decimal import Decimal

REPORT_YEAR = 2025
CLOSING_TIME = datetime(REPORT_YEAR, 12, 31, 12)
PLAN_YEAR = REPORT_YEAR + 1

# Sentinel end date for a period that has not been superseded yet.
OPEN_END_DATE = date(2099, 12, 31)

# Sales below this fraction of the target get a red status.
WARN_RATIO = Decimal("0.9")

BASE_TARGET = Decimal("50000")
YEARLY_GROWTH = Decimal("1.05")

# Idle timeout: a login session expires after this long without a request.
IDLE_MINUTES = 60

SEED = 1

"""Site configuration for the named queries: calendars, hold-out days and run times."""

from datetime import UTC, date, datetime, timedelta, timezone

from wireloom.functions.times import TimeRange
from wireloom.operators.flows import FileCalendar
from wireloom.operators.ldap_events import DirectoryLog
from wireloom.operators.samples import (
    COHORT_FILE_PATTERN,
    DISCOVERY_FILE_PATTERN,
    SampleConfig,
)
from wireloom.operators.vectors import Schedule

SCHEDULE = Schedule(span=timedelta(hours=6), hop=timedelta(hours=3))
RUN_TIME = datetime(2019, 12, 29, 12, 0, 40, tzinfo=UTC)
LATEST_RANGE = SCHEDULE.range_of_run(RUN_TIME)
PREVIOUS_RANGE = SCHEDULE.range_of_run(RUN_TIME - SCHEDULE.hop)
LIVE_RANGE = SCHEDULE.range_of_run(datetime(2020, 1, 1, 15, tzinfo=UTC))

# Used only by the query that interprets log timestamps as local time.
LOCAL_ZONE = timezone(timedelta(hours=8))

RETENTION = timedelta(hours=24)
RETENTION_RUNS = (
    datetime(2019, 12, 29, 9, tzinfo=UTC),
    datetime(2019, 12, 29, 18, tzinfo=UTC),
)

DELIVERY_PERIOD = timedelta(hours=12)
HOST_OF_INTEREST = "10.16.0.5"

DIRECTORY_LOG = DirectoryLog(server="dirgate", year=2019, rollover_month=1)

COHORT_SPEC = SampleConfig(
    calendar=FileCalendar(COHORT_FILE_PATTERN, 2018),
    features=("appearance", "byte_receive", "byte_send"),
    test_days=(date(2018, 11, 28), date(2018, 11, 29)),
)
DISCOVERY_SPEC = SampleConfig(
    calendar=FileCalendar(DISCOVERY_FILE_PATTERN, 2019),
    features=("appearance",),
    test_days=(date(2019, 10, 30), date(2019, 10, 31)),
)

# Inclusive file date cutoffs for the incremental host dictionary loads. A final load covers all remaining files.
DICTIONARY_LOAD_ENDS = (date(2019, 10, 18), date(2019, 10, 24))

FORECAST_HISTORY = TimeRange.before(
    datetime(2019, 10, 30, tzinfo=UTC), timedelta(days=12)
)
FORECAST_HORIZON = timedelta(days=2)

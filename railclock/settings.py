"""Default operating parameters."""

from datetime import timedelta

# Time zone used by timetables and dashboards.
LOCAL_ZONE = "America/New_York"

# A prediction within this many seconds of the schedule, early or late, counts as on time.
TOLERANCE_SECONDS = 60

# Delays beyond this threshold most likely indicate bad data.
PLAUSIBLE_DELAY_SECONDS = 7200

# Lookback window for a merge, measured from the latest capture in the stored fact table.
LOOKBACK = timedelta(hours=1)

# Freshness thresholds for a feed's latest capture. An error stops the refresh.
WARN_AFTER = timedelta(minutes=15)
ERROR_AFTER = timedelta(minutes=30)

# Capture and refresh intervals for continuous operation.
CAPTURE_INTERVAL = timedelta(minutes=5)
REFRESH_INTERVAL = timedelta(minutes=15)

# Simulated lag between a capture and the next refresh during a replay.
REFRESH_LAG = timedelta(minutes=3)

# Retry limit for a failed step, and the delay between attempts.
MAX_RETRIES = 2
RETRY_DELAY = timedelta(seconds=30)

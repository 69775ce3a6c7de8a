"""Default query dates, fixed so that results are reproducible regardless of the run date.

The lakehouse jobs do not use these: they default to the system clock unless a clock is provided.
"""

from datetime import date, datetime

# Replays write the loads before this timestamp first, then merge the later loads incrementally.
REPLAY_SPLIT = datetime(2024, 3, 1)
# Ingestion timestamp that replays use for pending landing files.
LOAD_TIMESTAMP = datetime(2024, 4, 2)
# Start and end of the loads that the rollback simulation reverts.
BAD_LOAD_WINDOW = (datetime(2024, 3, 1), datetime(2024, 3, 2))
# Models train on purchases before this date and score the rest.
TRAINING_CUTOFF = date(2024, 3, 1)
# Last date of history available to the volume forecast.
FORECAST_ORIGIN = date(2024, 3, 10)
# Reference date for synthetic data generation.
SYNTHETIC_TODAY = date(2024, 3, 31)

"""Runnable jobs: each takes ``(spark, data_dir)``, reads the desk's tables from
``data_dir`` and returns the job's result as a DataFrame.  Jobs that maintain
tables also write their outputs under the session's shared folder."""

from datetime import datetime

# Reporting instant used when a job is run without an explicit ``as_of``: the last
# second of the day the bundled snapshots were taken.
DEFAULT_AS_OF = datetime(2025, 7, 6, 23, 59, 59)

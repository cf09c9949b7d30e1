"""Default run parameters of the jobs.

The logs currently on hand cover 2025-03-01 00:00 up to 2025-03-31 00:00; the
defaults describe a run on the afternoon of the last full day, and the whole
span for range jobs.  Every job takes these as keyword arguments.
"""

DEFAULT_AS_OF = "2025-03-30 14:50:00"
DEFAULT_START = "2025-03-01 00:00:00"
DEFAULT_END = "2025-03-31 00:00:00"
DEFAULT_LAST_RUN = "2025-03-31 19:00:00"
DEFAULT_LAST_REFRESH = "2025-04-05 19:00:00"
DEFAULT_FIRST_DAY = "2025-03-01"
DEFAULT_LAST_DAY = "2025-03-30"
DEFAULT_PERIODS = (("2025-03-01", "2025-03-15"), ("2025-03-16", "2025-03-30"))
DEFAULT_UPSERT_LAST_DAY = "2025-03-03"
DEFAULT_SNAPSHOT_RANGES = (("2025-03-01", "2025-03-03"), ("2025-03-04", "2025-03-10"), ("2025-03-03", "2025-03-05"))
DEFAULT_LATENESS = "2 hours"
DEFAULT_DISORDER = "1 hour"

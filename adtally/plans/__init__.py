"""Named queries over a directory of exported tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the tables of :mod:`adtally.sources.tables`,
and returns a DataFrame. Queries that write use a new directory under ``spark.checkpoint.dir``. The
``sql`` directory holds plain SQL reference implementations of most queries, which the tests compare against.

An export is a snapshot, so these queries use fixed as-of dates rather than the current date. This makes
their results reproducible; each date is a parameter.
"""

from datetime import date, datetime, timezone

# The last day covered by the exported facts, and the last day covered by reports that have landed since.
LAST_STORED_DAY = date(2025, 3, 28)
LAST_LANDED_DAY = date(2025, 6, 30)

# A date followed by at least a full week of stored data.
MID_MONTH_DAY = date(2025, 3, 20)

# A date whose trailing week includes both stored and newly reported dates.
DAILY_LOAD_DAY = date(2025, 4, 2)

# These queries load their tables in a few bulk writes, so they never run compaction and need no daily partitions.
BULK_GRAIN = "month"

# The audit timestamp that loads set on the rows they write.
RUN_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)

"""repopulse: Spark-native analytics over code-hosting event logs.

The library ingests daily public event shards into a date-partitioned Parquet
lake and a flat raw event table, cleans and deduplicates the events, and builds
two daily reports on top of them:

* ``most_active_repos`` - the ten most active repositories of each day, ranked
  by a weighted score over each repository's last seven active days;
* ``human_vs_bot_activity`` - how each day's activity splits between bot and
  human accounts.

Leaderboards, trends, pivots, data-quality checks, approximate sketches,
streaming variants and incremental refreshes are built from those pieces.
Every operator is a function from DataFrame to DataFrame made of built-in Spark
expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"

"""Football team statistics as PySpark jobs: decoding, leaderboards, rankings and the day-partitioned stats table."""

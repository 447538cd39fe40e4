"""Writers: the day-partitioned stats table and JSON lines export."""

"""Value profiles, key profiles and approximate statistics for raw snapshots unioned with a ``file_name`` column."""

"""DataFrame transformations for cleaning, row identity, data quality, change data capture and history."""

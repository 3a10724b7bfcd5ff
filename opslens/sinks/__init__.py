"""Writers for tables, partitions and CSV reports."""

"""Sources and sinks: landing tables, CSV files, partitioned tables and reports."""

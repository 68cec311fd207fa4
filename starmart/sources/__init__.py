"""Sources and sinks: table folders, CSV export files, JDBC and sorted or partitioned writes."""

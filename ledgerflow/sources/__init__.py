"""Sources and sinks: declared-schema table reads, landed files, CSV, JDBC and versioned tables."""

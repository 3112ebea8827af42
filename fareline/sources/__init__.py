"""Sources and sinks: raw tables, lake tables, files, paged API, JDBC."""

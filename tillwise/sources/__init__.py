"""Sources and sinks: CSV files, landed CSV documents, stored tables, JDBC and extracts."""

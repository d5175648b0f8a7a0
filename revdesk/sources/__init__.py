"""Sources and sinks: declared-schema table reads, JDBC, workbook files, writers."""

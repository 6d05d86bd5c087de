"""Sources and sinks: stored tables, workbook sheets and JDBC databases."""

"""Sources and sinks: landed tables, feed bodies, CSV, JDBC and the catalog."""

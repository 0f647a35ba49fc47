"""Sources and sinks: landed tables, feed pages, the incident topic and JDBC."""

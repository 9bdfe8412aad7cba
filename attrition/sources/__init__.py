"""Sources and sinks: landed tables, the subscriber topic, the prediction store, CSV files."""

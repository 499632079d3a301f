"""Sources and sinks: landed feeds, file readers, catalog registration and table writers."""

"""Sources and sinks: file formats, file-based tables and database tables."""

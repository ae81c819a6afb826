"""Sources and sinks: raw log tables, text logs, typed events and result tables."""

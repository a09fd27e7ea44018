"""Sources and sinks: stored tables, landed CSV lines and streaming tables."""

"""Sources and sinks: metadata readers, scope selection, ingest and publishing."""

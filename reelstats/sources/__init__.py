"""Sources and sinks: raw table readers, declared schemas, catalog writes."""

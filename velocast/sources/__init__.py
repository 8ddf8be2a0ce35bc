"""Sources and sinks: declared schemas, validated readers, versioned tables, CSV export."""

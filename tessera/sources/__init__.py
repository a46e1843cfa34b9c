"""Sources and sinks: the report tables, CSV extracts and published layers."""

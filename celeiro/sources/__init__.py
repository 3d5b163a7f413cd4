"""Sources and sinks: input tables, delimited files, the statistics service and SQL databases."""

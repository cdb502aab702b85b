"""Sources and sinks: the input tables, the message topic, delimited exports and
serving tables."""

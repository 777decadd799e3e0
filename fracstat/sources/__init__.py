"""Sources and sinks: table loading, export-line parsing, schema reports."""

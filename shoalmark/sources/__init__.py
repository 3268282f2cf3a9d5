"""Sources and sinks: the occurrence API, landed files, tables, the summary CSV and run logs."""

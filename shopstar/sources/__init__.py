"""Sources and sinks: typed table readers, CSV feed parsing and the table store."""

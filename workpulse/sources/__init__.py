"""Sources and sinks: source tables, extract CSV files, the layer store and CSV exports."""

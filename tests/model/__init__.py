"""Pure-Python reference model of the ingestion rules, applied one event at a time. Shares no code with the library."""

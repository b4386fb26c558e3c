"""End-to-end load plans that combine operators and write their results."""

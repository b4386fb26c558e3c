"""Scalar column functions. All are independent of the session time zone."""

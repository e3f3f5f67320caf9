"""Column-level functions: parsing, geometry, calendar, flags, text and hashing."""

from txnrisk.functions import columns, hashing

__all__ = ["columns", "hashing"]

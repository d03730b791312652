"""Typed reads of the chain's tables, delimited-file loads, layouts and exports."""

"""Structured Streaming jobs: baskets to receipts, running totals, change audit."""

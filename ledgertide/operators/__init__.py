"""Reusable DataFrame operators: filters, lookups, attribution, keyed sinks and user steps."""

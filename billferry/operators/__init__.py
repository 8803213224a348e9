"""Reusable DataFrame transformations for profiles and jobs.

Billing-specific operators expect the column names defined in :mod:`billferry.sources.schema`.
All operators assume that keys may be heavily skewed.
"""

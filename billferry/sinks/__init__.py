"""Output sinks: versioned tables, the import file and the HTML table."""

from billferry.sinks.output import Output, StoredTable

__all__ = ["Output", "StoredTable"]

"""Migrate an ISP's subscribers, financial data and network inventory to a new billing system with Spark."""

from billferry.migration import Migration, migrate
from billferry.options import Options, Wave
from billferry.records import Records
from billferry.session import build_session
from billferry.sinks import Output
from billferry.sources import Database, Source

__all__ = [
    "Database",
    "Migration",
    "Options",
    "Output",
    "Records",
    "Source",
    "Wave",
    "build_session",
    "migrate",
]

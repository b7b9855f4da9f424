"""Time and attendance on Spark: builds an attendance ledger and reports from door-reader punches."""

from shiftledger.policy import (
    DATABASE_SOURCE,
    DEFAULT_POLICY,
    FILE_SOURCE,
    Policy,
    Source,
)
from shiftledger.session import build_session
from shiftledger.sources.tables import TableFolder
from shiftledger.sources.warehouse import Warehouse

__all__ = [
    "DATABASE_SOURCE",
    "DEFAULT_POLICY",
    "FILE_SOURCE",
    "Policy",
    "Source",
    "TableFolder",
    "Warehouse",
    "build_session",
]

"""News categorization and recommendation for corporate clients, on Spark."""

from newsrank.config import Settings, Topic
from newsrank.schemas import Inputs
from newsrank.session import build_session, tune
from newsrank.sources.tables import read_inputs
from newsrank.sources.warehouse import Warehouse

__all__ = [
    "Inputs",
    "Settings",
    "Topic",
    "Warehouse",
    "build_session",
    "read_inputs",
    "tune",
]

"""Advertising performance analytics on Spark: load daily ad reports, maintain monthly metrics, find champion ads."""

from adtally.functions.champion import ChampionRule
from adtally.functions.dates import DateWindow
from adtally.operators.creators import Roster
from adtally.sources.landing import Landing
from adtally.sources.tables import Tables
from adtally.store.load import Load, load_landed
from adtally.store.store import Store

__all__ = [
    "ChampionRule",
    "DateWindow",
    "Landing",
    "Load",
    "Roster",
    "Store",
    "Tables",
    "load_landed",
]

"""Registry of the tables the library writes, and checks that they are safe to rewrite."""

from __future__ import annotations

from playmart import schemas
from playmart.analytics.sketches import DAILY_AUDIENCES
from playmart.incremental.city_report import CITY_REPORT, CITY_REPORT_LEDGER
from playmart.incremental.event_log import EVENTS_BY_DAY
from playmart.incremental.fact import SONGPLAYS_BY_DAY, UNMATCHED_PLAYS
from playmart.incremental.ledger import Ledger
from playmart.incremental.levels import (
    LEVEL_HISTORY,
    LEVEL_OBSERVATIONS,
    LEVEL_CHANGE_POINTS,
)
from playmart.plans.build import is_compat
from playmart.schemas import TableSpec
from playmart.sources.warehouse import MissingTable, Warehouse
from playmart.streaming.adverts import ADVERT_UPGRADES, REQUESTS
from playmart.streaming.counters import (
    PAID_PLAYS_HOURLY,
    PAID_PLAYS_SEEN,
    TRENDING,
    TRENDING_LISTENERS,
)
from playmart.streaming.spells import SPELL_PLAYS, SPELLS
from playmart.streaming.star import LIVE_SONGPLAYS, LIVE_USERS

# Each ledger, paired with the downstream table that consumes its new rows.
_FEEDS = (
    (CITY_REPORT_LEDGER, CITY_REPORT),
    (LEVEL_OBSERVATIONS, LEVEL_HISTORY),
    (REQUESTS, ADVERT_UPGRADES),
    (PAID_PLAYS_SEEN, PAID_PLAYS_HOURLY),
    (TRENDING_LISTENERS, TRENDING),
    (SPELL_PLAYS, SPELLS),
)

ALL_TABLES = (
    *schemas.CORE_TABLES,
    schemas.REJECTED_EVENTS,
    schemas.REJECTED_SONGS,
    EVENTS_BY_DAY,
    UNMATCHED_PLAYS,
    SONGPLAYS_BY_DAY,
    LIVE_SONGPLAYS,
    LIVE_USERS,
    LEVEL_CHANGE_POINTS,
    DAILY_AUDIENCES,
    *(spec for feed in _FEEDS for spec in feed),
)


class UnfinishedBatch(RuntimeError):
    """Raised when a job was interrupted mid-batch and still needs that batch's files."""


def get_stored_table_spec(warehouse: Warehouse, name: str) -> TableSpec:
    """Return the spec for a ``schema.table`` name, with the column types it was stored with."""
    specs_by_name = {spec.name: spec for spec in ALL_TABLES}
    if name not in specs_by_name or not warehouse.exists(specs_by_name[name]):
        raise MissingTable(f"{name} does not exist in {warehouse.location}")
    if is_compat(warehouse, specs_by_name[name]):
        specs_by_name |= {
            spec.name: spec for spec in (schemas.SONGS_COMPAT, schemas.ARTISTS_COMPAT)
        }
    return specs_by_name[name]


def require_no_pending_batches(warehouse: Warehouse, *specs: TableSpec) -> None:
    """Raise if any of the tables is a ledger with rows not yet applied to its downstream table."""
    for ledger_spec, derived in _FEEDS:
        if ledger_spec in specs:
            pending = Ledger(warehouse, ledger_spec).news_since(warehouse.note(derived))
            if pending and not pending.is_first:
                raise UnfinishedBatch(
                    f"run the job that keeps {derived.name} to its end first"
                )

"""A Spark star-schema warehouse for a music service's activity log and song catalog."""

from playmart.plans.build import StarBuild
from playmart.plans.etl import RawSources, full_refresh, load_raw, rebuild_and_report
from playmart.plans.reports import export_reports
from playmart.session import build_session
from playmart.sources.warehouse import Warehouse

__all__ = [
    "RawSources",
    "StarBuild",
    "Warehouse",
    "build_session",
    "export_reports",
    "full_refresh",
    "load_raw",
    "rebuild_and_report",
]

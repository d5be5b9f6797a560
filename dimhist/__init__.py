"""Slowly changing dimensions on Spark.

This package exports the core API for loading and maintaining a dimension. See ``dimhist.operators``
for more audit, repair and query operators, and ``dimhist.plans`` for usage on two example dimensions.
"""

from dimhist.jobs.catch_up import catch_up, replay_feed, withdraw_load
from dimhist.jobs.load import (
    check,
    first_load,
    load,
    load_and_publish,
    load_from_file,
    publish,
)
from dimhist.operators.dedupe import dedupe
from dimhist.operators.facts import look_up
from dimhist.operators.history import build_dimension
from dimhist.operators.merge import change_set, classify, initial_load, merge, upsert
from dimhist.operators.migrate import migrate
from dimhist.operators.reconcile import reconcile, same_rows
from dimhist.operators.replay import replay
from dimhist.operators.temporal import as_of, current
from dimhist.sources.catalog import Database, Warehouse
from dimhist.sources.live import LiveTable
from dimhist.spec import DimensionSpec, Field, LoadSpec, Tracking

__all__ = [
    "Database",
    "DimensionSpec",
    "Field",
    "LiveTable",
    "LoadSpec",
    "Tracking",
    "Warehouse",
    "as_of",
    "build_dimension",
    "catch_up",
    "change_set",
    "check",
    "classify",
    "current",
    "dedupe",
    "first_load",
    "initial_load",
    "load",
    "load_and_publish",
    "load_from_file",
    "look_up",
    "merge",
    "migrate",
    "publish",
    "reconcile",
    "replay",
    "replay_feed",
    "same_rows",
    "upsert",
    "withdraw_load",
]

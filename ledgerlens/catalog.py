"""Registry of all reports and jobs by name, for the CLI and for callers that run every job."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlens.ingest import checks, feed, files, storage
from ledgerlens.models import classifiers, history, peers
from ledgerlens.plans import (
    access,
    alerts,
    backtests,
    cases,
    estimates,
    full_run,
    hotspots,
    kpis,
    ledger,
    networks,
    patterns,
    rules,
    sweep,
    timed_rules,
    views,
)
from ledgerlens.streaming import alerts as live_alerts
from ledgerlens.streaming import feed as live_feed
from ledgerlens.streaming import windows as live_windows

Job = Callable[..., DataFrame]

_MODULES = (
    *(views, kpis, rules, timed_rules, sweep, patterns),
    *(alerts, cases, backtests, hotspots, access, ledger, networks, estimates),
    *(checks, storage, files, feed, full_run),
    *(live_feed, live_alerts, live_windows),
    *(history, classifiers, peers),
)

# A job is a public function whose first two parameters are `spark` and `source`.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crosstally.learning import failure_risk, pair_yield, queue_wait
from crosstally.plans import (
    audits,
    backfill,
    clusters,
    corrections,
    diagnostics,
    estimates,
    execution,
    issues,
    items,
    loads,
    nightly,
    pairs,
    prechecks,
    queue,
    recovery,
    repairs,
    resend,
    unkeyed,
)
from crosstally.streaming import ledger as live_ledger
from crosstally.streaming import live, timeouts, verdicts
from crosstally.streaming import queue as live_queue

_MODULES = (
    queue,
    prechecks,
    corrections,
    pairs,
    resend,
    backfill,
    items,
    repairs,
    execution,
    recovery,
    issues,
    nightly,
    loads,
    audits,
    diagnostics,
    unkeyed,
    clusters,
    estimates,
    live_queue,
    live_ledger,
    verdicts,
    timeouts,
    live,
    failure_risk,
    queue_wait,
    pair_yield,
)

# A job is a public function defined in these modules whose first parameters are spark and data_dir.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}

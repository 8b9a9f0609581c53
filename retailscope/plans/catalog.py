"""Every job by name, for the command line."""

from __future__ import annotations

import inspect

from retailscope.plans import (
    anomalies,
    batch_report,
    classification,
    clustering,
    customer_base,
    customer_scores,
    exports,
    history,
    modelling,
    profiling,
    scheduled,
    segment_reports,
    streams,
)

_MODULES = [
    segment_reports, profiling, exports, streams, modelling, clustering, classification, anomalies, customer_scores, history,
    batch_report, scheduled, customer_base,
]
_NOT_JOBS = {"message_stream"}  # gives a stream, which cannot be written as a table


def jobs() -> dict:
    """Functions of the job modules that need a session and a data folder only and return a table, by name."""
    found = {}
    for module in _MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(job)
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            own = job.__module__ == module.__name__ and not name.startswith("_") and name not in _NOT_JOBS
            if own and needed == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                found[name] = job
    return dict(sorted(found.items()))

"""Every query by name, for the command-line runner."""

from __future__ import annotations

from shoptrail.plans import approx, ingest, mining, outcomes, path_reports, steps

_MODULES = (ingest, path_reports, approx, mining, outcomes, steps)
_HELPERS = {
    "section_path_frequency_of", "section_path_counts", "engagement_counts", "view_anchored_counts_of", "view_anchored_path_frequency_exact_of",
    "transition_probabilities_of", "hourly_event_counts_of", "heavy_visitor_ids", "run_daily_reports",
    "ingest_arrivals", "ingested_events", "current_counters", "init_counters", "upsert_counters",
    "write_ingest", "dedupe_summary", "keep_first_copies", "pagerank", "propensity_features",
    "fit_propensity", "visitor_features", "write_daily_engagement", "read_daily_engagement",
}


def queries() -> dict:
    """Query name -> function of (spark, tables_dir), for every public query of the plan modules."""
    out = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or name in _HELPERS or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                out[name] = fn
    return out

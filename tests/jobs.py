"""Lookup of the named jobs of the library by name."""

from loglens.plans import dashboard, ingest, reports, requests

MODULES = (requests, ingest, dashboard, reports)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)

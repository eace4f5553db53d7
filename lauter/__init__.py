"""Load paginated JSON directories into bronze, silver and gold tables with PySpark."""

import sys

from pyspark import cloudpickle

from lauter.plans.explore import listings_in, register_views
from lauter.plans.refresh import refresh
from lauter.session import start_session
from lauter.sources.lake import Lake
from lauter.sources.live import HttpSource
from lauter.sources.object_store import ObjectStore
from lauter.sources.paged import ReplaySource
from lauter.sources.scratch import disposable_scratch
from lauter.spec import BREWERIES, DatasetSpec, RepairRule

__all__ = [
    "BREWERIES",
    "DatasetSpec",
    "HttpSource",
    "Lake",
    "ObjectStore",
    "RepairRule",
    "ReplaySource",
    "disposable_scratch",
    "listings_in",
    "refresh",
    "register_views",
    "start_session",
]

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

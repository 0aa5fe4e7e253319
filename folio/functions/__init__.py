"""Column expressions and the small per-row helpers that Python tasks run."""

from __future__ import annotations

import types

from pyspark import cloudpickle


def ship_with_tasks(*modules: types.ModuleType) -> None:
    """Send these modules' code with every Python task that uses them.

    Executors may not have this package installed.  Pickling the helper
    modules by value makes each UDF self-contained, so no ``addPyFile`` or
    cluster-wide install is needed for the few stages that run Python.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)

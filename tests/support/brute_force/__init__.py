"""Brute-force reference implementations of jobs whose expected output cannot be expressed in SQL.

Each function is named after its job, takes a `Tables` instance and returns the expected rows as tuples.
"""

from tests.support.brute_force import dialect, files, models, statistics, stores

_MODULES = (dialect, files, models, statistics, stores)
BRUTE_FORCE = {
    name: getattr(module, name) for module in _MODULES for name in dir(module)
}

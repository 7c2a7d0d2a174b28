"""The named queries. Each takes a session and a folder of tables, and returns a DataFrame.

Those that write take an ``out`` folder, and use a new one in the shared folder if none is given.
Those that take an ``inbox`` read it in place of the inbox tables; it may be a folder of plain files.

Unless a query says otherwise, money is in minor units, and the ledger history means its usable rows:
those with a date, an amount and a configured office, repeats included.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from levybook.plans import (
    allocation,
    audit,
    configuration,
    contributions,
    daily,
    estimates,
    inbox,
    live,
    reports,
    upkeep,
)

_QUERY_MODULES = (
    daily,
    inbox,
    contributions,
    configuration,
    allocation,
    reports,
    audit,
    estimates,
    upkeep,
    live,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the query modules, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Ready-made jobs. Each takes a session and a folder, and returns a DataFrame.

The folder is a catalogue of input tables. Jobs that only analyse silver or flat rows accept
a warehouse as well, and then read its stored tables. Jobs that store tables take a `location`
for their warehouse; without one they use working space that lasts as long as the application.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of this package's modules, by name."""
    modules = [
        import_module(f"{__name__}.{m.name}")
        for m in iter_modules(__path__)
        if not m.ispkg
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }

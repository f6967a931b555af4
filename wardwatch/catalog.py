"""Registry of built-in queries. Each takes a session and a directory of standard tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from wardwatch.evaluation import queries as evaluation
from wardwatch.features import queries as features
from wardwatch.ingest import queries as ingest
from wardwatch.models import queries as models
from wardwatch.plans import queries as plans
from wardwatch.reports import queries as reports
from wardwatch.streaming import queries as streaming


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions keyed by name, excluding imported functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = get_public_functions(
    ingest, reports, features, evaluation, models, plans, streaming
)

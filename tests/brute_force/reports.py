"""Maps each deterministic report to its reference implementation, matched by module and function name."""

from importlib import import_module

from newsieve.cli import REPORTS


def _find_reference_impl(name):
    module = REPORTS[name].__module__.rpartition(".")[2]
    return (
        None
        if module == "models"
        else getattr(import_module(f"tests.brute_force.{module}"), name, None)
    )


REFERENCE_IMPLS = {
    name: _find_reference_impl(name) for name in REPORTS if _find_reference_impl(name)
}

"""Memoization for column expression builders. Every expression node costs several JVM calls, and the large
expressions in this package have hundreds of nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

_Arguments = ParamSpec("_Arguments")
_Built = TypeVar("_Built")


def built_once(build: Callable[_Arguments, _Built]) -> Callable[_Arguments, _Built]:
    """Memoize ``build`` for hashable arguments such as column names. Calls with Column arguments bypass the cache."""
    cached_build = lru_cache(maxsize=64)(build)

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Built:
        is_cacheable = all(
            isinstance(value, Hashable) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper

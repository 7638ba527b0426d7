"""Large objects that a Python worker keeps between tasks.

Spark reuses its Python workers from stage to stage. If every operator kept its own models there, they
would add up over a pipeline, so a worker keeps only the one that was asked for last.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

_kept: list[tuple[tuple, object]] = []


def keep_latest[T](build: Callable[..., T], *arguments: Hashable) -> T:
    """``build(*arguments)``, built anew only if this worker was asked for another object since."""
    asked = (build, arguments)
    if not _kept or _kept[0][0] != asked:
        _kept.clear()
        _kept.append((asked, build(*arguments)))
    return _kept[0][1]

"""Resolve collisions in generated column and table names."""

from __future__ import annotations

from collections.abc import Iterable


def make_unique_names(
    names: Iterable[str],
    reserved: Iterable[str] = (),
    suffix: str = "_",
    exact: bool = False,
) -> list[str]:
    """Append ``suffix`` to each name until it is unique, ignoring case unless ``exact`` is set."""
    normalize = str if exact else str.lower
    seen = set(map(normalize, reserved))
    unique_names = []
    for name in names:
        while normalize(name) in seen:
            name += suffix
        seen.add(normalize(name))
        unique_names.append(name)
    return unique_names

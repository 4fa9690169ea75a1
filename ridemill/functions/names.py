"""Helpers for normalizing CSV headers to column names and referencing those columns safely."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    str_to_map,
    translate,
    try_element_at,
)

from ridemill.fields import STRICT_NAME_BY_HEADER
from ridemill.functions.text import strip


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def make_unique_names(names: Sequence[str], reserved: Collection[str]) -> list[str]:
    """Append underscores to each name that collides with ``reserved`` until it is unique."""
    aliases = []
    for name in names:
        alias = name
        while alias in reserved or (
            alias != name and (alias in names or alias in aliases)
        ):
            alias += "_"
        aliases.append(alias)
    return aliases


def lookup_strict_name(header: Column) -> Column:
    """Return the strict column name for an exact match of a known header, otherwise null."""
    pairs = ",".join(f"{known}:{name}" for known, name in STRICT_NAME_BY_HEADER.items())
    return try_element_at(str_to_map(lit(pairs)), header)


def strict_name(header: Column) -> Column:
    """Look up a known header; otherwise strip, lowercase and replace spaces with underscores."""
    return coalesce(
        lookup_strict_name(header), translate(lower(strip(header)), " ", "_")
    )


def generic_name(header: Column) -> Column:
    """Normalize a header to snake_case, so ``Tip %`` and `` tip-pct`` both become ``tip_pct``."""
    expanded = regexp_replace(lower(header), "%", "pct")
    return btrim(regexp_replace(expanded, r"[^\p{L}\p{N}]++", "_"), lit("_"))

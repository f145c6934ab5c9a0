"""Which columns of its input an operator passes on."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def carried(docs: DataFrame, added: Iterable[str], keep: list[str] | None = None) -> list[str]:
    """The columns ``keep`` (default: all) without those that the operator adds anew.

    Names are compared without regard to case, as Spark does.  Names that begin
    with an underscore are for the operators' own use and aren't passed on.
    """
    taken = {a.lower() for a in added}
    return [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken and not c.startswith("_")]


def schema(docs: DataFrame, names: Iterable[str], added: dict[str, str] | None = None) -> str:
    """DDL of the columns ``names`` of ``docs``, then of the added ones."""
    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    return ", ".join(f"`{n}` {t}" for n, t in ({n: types[n] for n in names} | (added or {})).items())

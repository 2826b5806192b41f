"""Names for working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many leading underscores as it takes to differ from all columns of ``df``."""
    longest = max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0)
    return ["_" * (longest + 1) + name for name in names]

"""Wide-to-long reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_groups(df: DataFrame, ids, groups, label: str, names) -> DataFrame:
    """Turn groups of columns into rows, one row per input row and group.

    ``groups`` is a list of ``(label_value, [source columns])``; each output
    row holds ``ids``, the label column and the group's columns renamed to
    ``names``. Nulls are kept. Done with ``inline(array(struct...))``, a narrow
    per-row expansion with no shuffle.
    """
    structs = [
        F.struct(F.lit(value).alias(label), *[F.col(src).alias(name) for src, name in zip(cols, names)])
        for value, cols in groups
    ]
    return df.select(*ids, F.inline(F.array(*structs)))

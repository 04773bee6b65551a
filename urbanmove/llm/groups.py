"""Work on groups of rows in Arrow batches, many small groups to a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_groups(rows: DataFrame, function: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply `function` to all rows that are equal in the long column `group`, which must be few enough for one task.

    Groups are dealt out by Spark's shuffle and sorted, so a task holds one group and one batch at a time.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
            found = [x for x in map(function, tables) if x is not None and len(x)]
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()

        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(batch)]
            done = []
            for low, high in zip(cuts[:-1], cuts[1:]):
                if held and held[-1].column("group")[-1].as_py() != keys[low]:
                    done.append(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(low, high - low))
            yield from results(done)
        if held:
            yield from results([pa.Table.from_batches(held)])

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)

"""State of many keys kept together, for streaming steps that need Python.

A Python call per key costs far more than the work on that key. Keys are
therefore dealt into ``SHARES`` shares by their hash, and a step runs once per
share that a micro-batch touches: its state is one table with a row per key,
and the step works on whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARES = 256
"""Number of shares. A checkpoint holds its state by share, so a stream keeps the number it began with."""


def share_of(*keys: str) -> Column:
    """The share of a key. Rows with a null in a single key have one to themselves, so the key itself can be filled."""
    share = F.pmod(F.xxhash64(*keys), F.lit(SHARES)).cast("int")
    return F.when(F.col(keys[0]).isNull(), F.lit(-1)).otherwise(share) if len(keys) == 1 else share


def packed(table) -> bytes:
    """A pandas table as compressed Arrow bytes."""
    import pyarrow as pa

    arrow = pa.Table.from_pandas(table, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, arrow.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(arrow)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes):
    """The pandas table that ``packed`` stored."""
    import pyarrow as pa

    return pa.ipc.open_stream(bytes(data)).read_pandas()


def newer_rows(rows, held, key: str, time: str):
    """The latest row per key of ``rows`` if it is newer than the one ``held``, and which held rows it replaces."""
    latest = rows.sort_values(time, kind="stable").drop_duplicates(key, keep="last")
    if held is None:
        return latest, None
    held_time = held.set_index(key)[time].reindex(latest[key], fill_value=-(2**63)).to_numpy()
    latest = latest[latest[time].to_numpy() > held_time]
    return latest, held[key].isin(latest[key])


def summed(tables: list, keys: list[str]):
    """Column sums per key over several tables (nulls are keys too), without the keys whose sums are all 0."""
    import pandas as pd

    sums = pd.concat(tables, ignore_index=True).groupby(keys, dropna=False, sort=False).sum()
    return sums[(sums != 0).any(axis=1)].reset_index()

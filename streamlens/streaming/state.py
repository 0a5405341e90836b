"""Per-key state functions for ``applyInPandasWithState``.

Each function receives one key's rows of a micro-batch as pandas chunks and its state, and
returns output rows.  Times are epoch microseconds (``long``) so that nothing depends on a
time zone inside Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

# --- latest profile per user -----------------------------------------------------------------

LATEST_STATE = "offset long, region string"
REGION_CHANGE = "user_key string, offset long, region string, is_delete boolean"


def latest_profile():
    """A state function keeping each user's latest profile event by offset; a deletion keeps no region.

    It emits one change row when the latest event moved on.  Chunks are folded one at a
    time, so a hot user's batch is never held whole.
    """

    def latest(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        best = None
        for chunk in chunks:
            if chunk.empty:
                continue
            row = chunk.loc[chunk["offset"].idxmax()]
            if best is None or row["offset"] > best["offset"]:
                best = row
        if best is None:
            return
        if state.exists and best["offset"] <= state.get[0]:
            return
        state.update((int(best["offset"]), None if bool(best["is_delete"]) else best["region"]))
        yield pd.DataFrame(
            {
                "user_key": [key[0]],
                "offset": [int(best["offset"])],
                "region": [None if bool(best["is_delete"]) else best["region"]],
                "is_delete": [bool(best["is_delete"])],
            }
        )

    return latest

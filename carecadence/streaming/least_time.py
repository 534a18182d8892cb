"""Keyed state that remembers the least time of each key and passes on only what lowers it.

The module is pickled by value, so executors run it without this package installed.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor


class LeastTime(StatefulProcessor):
    """Emits a key when it is new, and again when an earlier ``timestamp`` arrives for it.

    A key untouched for ``keep_ms`` is forgotten. Should a row come for it later still, the key is
    emitted once more, so whoever reads the output takes its least time per key.
    """

    def __init__(self, keys: list[str], keep_ms: int):
        self.keys, self.keep_ms = keys, keep_ms

    def init(self, handle) -> None:
        self.least = handle.getValueState("least", "least timestamp_ntz", self.keep_ms)

    def handleInputRows(self, key, rows, timerValues):
        least = min((t for t in (part["timestamp"].min() for part in rows) if not pd.isna(t)), default=None)
        known = self.least.get()
        if known is None or least is not None and (known[0] is None or least < known[0]):
            self.least.update((least,))
            yield pd.DataFrame([[*key, least]], columns=[*self.keys, "first_seen"])

    def close(self) -> None:
        pass


cloudpickle.register_pickle_by_value(sys.modules[__name__])

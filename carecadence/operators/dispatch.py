"""Per-partition delivery loop of the outbox, its journal, and an offline gateway stand-in.

Only the standard library, pandas and pyarrow are used here, and the module is
pickled by value, so executors run it without this package installed.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

ATTEMPT_COLUMNS = ["message_key", "identifier", "attempt_no", "to_number", "status_code", "error"]


class Journal:
    """The calls made for each message, in one small file per message that every executor can read.

    An entry is written before a call and again with its answer. So whatever happens to a
    task, a message that may have gone out has an entry. Writing one costs far less than the call.
    """

    def __init__(self, folder: str):
        self.store, self.folder = pa.fs.FileSystem.from_uri(folder)
        self.made: set[str] = set()

    def _path(self, key: str) -> str:
        return f"{self.folder}/{key[:2]}/{key}.json"

    def read(self, key: str) -> list[dict] | None:
        """The calls noted for a message; none at all if it was never begun."""
        path = self._path(key)
        if self.store.get_file_info(path).type == pa.fs.FileType.NotFound:
            return None
        with self.store.open_input_stream(path) as file:
            lines = file.read().decode().split("\n")
        return [json.loads(line) for line in lines[:-1]]  # an unfinished line has no end

    def write(self, key: str, calls: list[dict]) -> None:
        folder = self._path(key).rpartition("/")[0]
        if folder not in self.made:
            self.store.create_dir(folder)
            self.made.add(folder)
        with self.store.open_output_stream(self._path(key)) as file:
            file.write("".join(json.dumps(c) + "\n" for c in calls).encode())


def deliver(sender, journal_folder: str):
    """``mapInPandas`` body: one call per message, a second call after a 500 when a second number exists.

    Messages with a journal entry are not called again; a call without a noted answer counts as
    unanswered. An error of the sender is noted as such and the next message goes out.
    """
    def run(batches):
        journal = Journal(journal_folder)
        for b in batches:
            out = []
            for key, ident, n1, n2, body in zip(b["message_key"], b["identifier"], b["to_number"],
                                                b["to_number2"], b["payload"]):
                calls = journal.read(key)

                def call(number, own_key, earlier):
                    now = {"message_key": key, "identifier": ident, "attempt_no": len(earlier) + 1,
                           "to_number": number, "status_code": None, "error": None}
                    journal.write(key, [*earlier, now])
                    try:
                        now["status_code"] = sender(json.loads(body) | {"to_number": number}, own_key)
                    except Exception as error:
                        now["error"] = f"{type(error).__name__}: {error}"
                    journal.write(key, [*earlier, now])
                    return [*earlier, now]

                if calls is None:
                    calls = call(n1, key, [])
                if len(calls) == 1 and calls[0]["status_code"] == 500 and n2 is not None:
                    calls = call(n2, key + ":2", calls)
                out += [[c[name] for name in ATTEMPT_COLUMNS] for c in calls]
            yield pd.DataFrame(out, columns=ATTEMPT_COLUMNS).astype(
                {"attempt_no": "int32", "status_code": "Int32"})

    return run


def offline_sender(message: dict, key: str) -> int:
    """Gateway stand-in for dry runs: 200 for a plain ASCII number with the country prefix, else 422."""
    number = message.get("to_number") or ""
    ok = number.isascii() and number.isdigit() and number.startswith("62") and 10 <= len(number) <= 15
    return 200 if ok else 422


cloudpickle.register_pickle_by_value(sys.modules[__name__])

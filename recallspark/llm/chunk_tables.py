"""Tables from a piece of text to what a tokenizer makes of it, one for each worker process."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

_tables: dict[Hashable, ChunkTable] = {}


class ChunkTable(dict):
    """Remembers the result for each distinct chunk of text, within a bounded memory.

    ``learn`` encodes the chunks that are new, each one once.  Once ``limit``
    entries are kept, further ones stay only until the next call: common chunks
    come early and stay, and a rare one is encoded again where it comes back.
    """

    def __init__(self, encode: Callable[[list], list], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit, self.passing = encode, limit, []

    def learn(self, chunks: Iterable) -> None:
        for chunk in self.passing:
            del self[chunk]
        new = [chunk for chunk in set(chunks) if chunk not in self]
        if new:
            self.update(zip(new, self.encode(new), strict=True))
        # Long chunks are rare and take more room than an entry should.
        self.passing = new if len(self) > self.limit else [chunk for chunk in new if len(chunk) > 100]


def worker_table(key: Hashable, start: Callable[[], ChunkTable]) -> ChunkTable:
    """The table of this worker process for ``key``; the tasks that the process runs one after the other share it."""
    if key not in _tables:
        _tables.clear()
        _tables[key] = start()
    return _tables[key]

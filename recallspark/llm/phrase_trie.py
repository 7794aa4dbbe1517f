"""Count phrases of one to three words in bounded memory with a burst trie of hash containers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

#: Phrases in a hash container before it bursts into one container for each second word.
BURST = 4096
#: Phrases held at once, about; beyond that, whole subtrees are given out.
HELD = 500_000

_LOW = (1 << 32) - 1


class PhraseTrie:
    """Phrases by word numbers from 1 up; 0 stands for no word.

    A first word has one hash container with the rest of its phrases, until that grows too
    large and bursts into one for each second word.  A container's path packs the words that lead to it.
    """

    def __init__(self, burst: int = BURST, held: int = HELD):
        self.burst, self.held = burst, held
        self.containers: defaultdict[int, dict[int, int]] = defaultdict(dict)
        self.split = np.zeros(1, bool)  # the first words whose container has burst

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases given as rows of three word numbers."""
        if not len(phrases):
            return
        phrases = phrases.astype(np.int64)
        first, rest = phrases[:, 0], phrases[:, 1] << 32 | phrases[:, 2]
        order = np.lexsort((rest, first))
        first, rest = first[order], rest[order]
        starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])))
        counts = np.diff(np.append(starts, len(first)))
        first, rest = first[starts], rest[starts]
        if first[-1] >= len(self.split):
            self.split = np.append(self.split, np.zeros(first[-1], bool))
        deep = self.split[first]
        paths, rest = np.where(deep, first << 32 | rest >> 32, first), np.where(deep, rest & _LOW, rest)
        touched, at = {}, None
        for path, left, count in zip(paths.tolist(), rest.tolist(), counts.tolist(), strict=True):
            if path != at:
                at, container = path, self.containers[path]
                touched[path] = container
            container[left] = container.get(left, 0) + count
        for path, container in touched.items():
            if path <= _LOW and len(container) > self.burst:
                self._burst(path)

    def _burst(self, first: int) -> None:
        self.split[first] = True
        for rest, count in self.containers.pop(first).items():
            self.containers[first << 32 | rest >> 32][rest & _LOW] = count

    def spill(self) -> tuple[np.ndarray, np.ndarray] | None:
        """If too much is held: the largest subtrees, until half of the room is free, as one sorted run."""
        sizes: dict[int, int] = defaultdict(int)
        for path, container in self.containers.items():
            sizes[path if path <= _LOW else path >> 32] += len(container)
        total, chosen = sum(sizes.values()), set()
        if total <= self.held:
            return None
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if total <= self.held // 2:
                break
            chosen.add(first)
            total -= sizes[first]
        return self._take([path for path in self.containers if (path if path <= _LOW else path >> 32) in chosen])

    def rest(self) -> tuple[np.ndarray, np.ndarray]:
        """All that is left, as one sorted run."""
        return self._take(list(self.containers))

    def _take(self, paths: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Remove containers and return their phrases in order, with their counts."""
        taken = [self.containers.pop(path) for path in paths]
        lengths = [len(container) for container in taken]
        path = np.repeat(np.array(paths, np.int64), lengths)
        rest = np.fromiter((key for container in taken for key in container), np.int64, sum(lengths))
        counts = np.fromiter((n for container in taken for n in container.values()), np.int64, sum(lengths))
        deep = path > _LOW
        phrases = np.stack(
            [np.where(deep, path >> 32, path), np.where(deep, path & _LOW, rest >> 32), rest & _LOW], axis=1
        )
        order = np.lexsort(phrases.T[::-1])
        return phrases[order], counts[order]

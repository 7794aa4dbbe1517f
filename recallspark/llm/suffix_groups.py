"""Suffix array construction by grouping, in linear time and without recursion.

Suffixes are first put into groups by their Lyndon prefix, the highest group first:
each suffix of a group hands its prefix on to the nearest suffix before it that is in
a lower group, its previous smaller one.  Once the groups are complete, one pass from
the lowest suffix up writes every group in its final order (Baier, "Linear-time
suffix sorting", 2016).
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order.

    ``text`` holds the numbers 0 to its largest one, and ends with the only 0.
    """
    n = len(text)
    count = [0] * (max(text, default=0) + 2)
    for symbol in text:
        count[symbol + 1] += 1
    for i in range(1, len(count)):
        count[i] += count[i - 1]
    # A group is a stretch of ``row``; its first place there is its name, which grows with its rank.
    size, group, place, row, fill = [0] * (n + 1), [0] * n, [0] * n, [0] * n, count[:]
    for i, symbol in enumerate(text):
        at = fill[symbol]
        fill[symbol] = at + 1
        row[at], place[i], group[i] = i, at, count[symbol]
        size[count[symbol]] += 1
    before = [-1] * n
    end = n
    while end > 0:
        start = group[row[end - 1]]
        members = sorted(row[start:end]) if end - start > 1 else (row[start],)
        votes: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                votes[j] = votes.get(j, 0) + 1
        # Those that were pointed at most often rank highest within their old group.
        levels: dict[int, list[int]] = {}
        for j, times in votes.items():
            levels.setdefault(times, []).append(j)
        for times in sorted(levels, reverse=True) if len(levels) > 1 else levels:
            moved = levels[times]
            for j in moved:
                old = group[j]
                size[old] -= 1
                last, at = old + size[old], place[j]
                other = row[last]
                row[at], place[other] = other, at
                row[last], place[j] = j, last
            for j in moved:
                new = group[j] + size[group[j]]
                group[j] = -1 - new
            for j in moved:
                group[j] = -1 - group[j]
                size[group[j]] += 1
        end = start
    out, placed = [-1] * n, [False] * n
    if n:
        out[0], placed[n - 1] = n - 1, True
    following = list(range(n + 1))
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not placed[j]:
            at = following[group[j]]
            following[group[j]] = at + 1
            out[at], placed[j] = j, True
            j = before[j]
    return out

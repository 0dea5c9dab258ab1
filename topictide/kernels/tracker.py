"""Sequential stable id tracking. `operators.tracking` implements the same logic with joins."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from heapq import heappop, heappush
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple


class Update(NamedTuple):
    """A cluster update to emit. `first` is the cluster's earliest member."""

    step: int
    label: int
    born_step: int
    born_label: int
    first: int
    n_documents: int
    updates: int


@dataclass(slots=True, eq=False)
class Entry:
    """A stable id, keyed by the step and label of the cluster it was first assigned to.

    It refers to the members of `stored_label` as of `stored_step` without materializing them;
    `first` is the earliest member. It is `live` while assigned to a cluster. The last two fields
    hold the sum and sum of squares of the members' current labels, which are used to detect when
    all members are in the same cluster again.
    """

    born_step: int
    born_label: int
    stored_step: int = 0
    first: int = 0
    stored_label: int = 0
    n_documents: int = 0
    updates: int = 0
    live: int = 0
    label_sum: int = 0
    label_squares: int = 0

    def is_together(self) -> bool:
        """Return whether all members share one label, i.e. their labels have zero variance."""
        return self.label_sum**2 == self.n_documents * self.label_squares

    def give_to(self, step: int, label: int, first_member: int, size: int) -> bool:
        """Assign this id to a cluster containing all members; return whether to emit an update."""
        should_emit = size != self.n_documents or not self.live
        if size != self.n_documents:
            self.stored_step, self.first, self.stored_label = step, first_member, label
        self.n_documents = size
        self.updates += should_emit
        return should_emit


ENTRY_FIELDS = [field.name for field in fields(Entry)]
entry_values = attrgetter(*ENTRY_FIELDS)

_stored_step = attrgetter("stored_step")


def best_match(contained_entries: Collection[Entry], cluster_size: int) -> Entry | None:
    """Return the contained entry that matches the cluster exactly, or else the earliest stored."""

    def sort_key(entry: Entry) -> tuple:
        return (
            entry.n_documents != cluster_size,
            entry.stored_step,
            entry.first,
            entry.stored_label,
        )

    return min(contained_entries, key=sort_key, default=None)


class IdTracker:
    """Converts moves (step, document, label) into updates. Document ids follow arrival order.

    History is only required for documents that will move. All other documents with a given label
    can be collapsed into one past move of the earliest of them, with their count as a fourth value.
    """

    def __init__(
        self, entries: Iterable[Entry] = (), past_moves: Iterable[Sequence[int]] = ()
    ) -> None:
        """Restore state from `past_moves`, sorted by step, and the entries as of the last move."""
        self.entries = sorted(entries, key=_stored_step)
        # Per document: its move history as (step, label) pairs.
        self._paths: dict[int, list[tuple[int, int]]] = defaultdict(list)
        # Per label: its size, a min-heap of current and former members, the entries stored from
        # it, the entries it now fully contains, and the entry currently assigned to it.
        self._sizes: dict[int, int] = defaultdict(int)
        self._entrants: dict[int, list[int]] = defaultdict(list)
        self._stored: dict[int, list[Entry]] = defaultdict(list)
        self._inside: dict[int, set[Entry]] = defaultdict(set)
        self._live: dict[int, Entry] = {}
        for move in past_moves:
            self._place(*move)
        for entry in self.entries:
            self._stored[entry.stored_label].append(entry)
            if entry.is_together():
                self._inside[entry.label_sum // entry.n_documents].add(entry)
            if entry.live:
                self._live[entry.label_sum // entry.n_documents] = entry

    def advance(self, moves: Iterable[Sequence[int]]) -> Iterator[Update]:
        """Apply the moves, assigning ids to changed clusters and yielding updates after each step."""
        for step, step_moves in groupby(moves, itemgetter(0)):
            affected_labels = {
                label for move in step_moves for label in self._move(*move)
            }
            previously_live = [
                self._live.pop(label)
                for label in affected_labels
                if label in self._live
            ]
            nonempty_labels = [label for label in affected_labels if self._sizes[label]]
            yield from filter(
                None, [self._identify(step, label) for label in nonempty_labels]
            )
            for entry in previously_live:
                entry.live = 0
            for label in nonempty_labels:
                self._live[label].live = 1

    def rehearse(self, moves: Iterable[Sequence[int]]) -> set[Entry]:
        """Apply the moves without assigning ids; return the entries that `advance` could select."""
        initial_entries = {
            label: set(contained) for label, contained in self._inside.items()
        }
        candidates = set()
        for move in moves:
            for label in self._move(*move):
                candidates.update(initial_entries.pop(label, ()), self._inside[label])
        return candidates

    def _place(self, step: int, document: int, label: int, weight: int = 1) -> None:
        history = self._paths[document]
        if history:
            self._sizes[history[-1][1]] -= weight
        history.append((step, label))
        self._sizes[label] += weight
        heappush(self._entrants[label], document)

    def _move(self, step: int, document: int, label: int) -> tuple[int, ...]:
        """Move a document, update the entries that include it, and return the affected labels."""
        self._place(step, document, label)
        history = self._paths[document]
        if len(history) == 1:
            return (label,)
        previous_label = history[-2][1]
        sum_delta = label - previous_label
        squares_delta = label**2 - previous_label**2
        for (since, past_label), (until, _) in pairwise(history):
            stored = self._stored[past_label]
            start = bisect_left(stored, since, key=_stored_step)
            for entry in stored[
                start : bisect_left(stored, until, start, key=_stored_step)
            ]:
                entry.label_sum += sum_delta
                entry.label_squares += squares_delta
                if entry.label_sum == entry.n_documents * label and entry.is_together():
                    self._inside[label].add(entry)
        remaining = self._inside[previous_label] - self._inside[label]
        self._inside[previous_label] = set(filter(Entry.is_together, remaining))
        return previous_label, label

    def _identify(self, step: int, label: int) -> Update | None:
        size = self._sizes[label]
        member_heap = self._entrants[label]
        while self._paths[member_heap[0]][-1][1] != label:
            heappop(member_heap)

        entry = best_match(self._inside[label], size)
        if entry is None:
            entry = Entry(step, label)
            self.entries.append(entry)
            self._inside[label].add(entry)
        elif entry.n_documents < size:
            stored = self._stored[entry.stored_label]
            del stored[bisect_left(stored, entry.stored_step, key=_stored_step)]
        if entry.n_documents < size:
            self._stored[label].append(entry)
            entry.label_sum, entry.label_squares = size * label, size * label**2

        self._live[label] = entry
        if not entry.give_to(step, label, member_heap[0], size):
            return None
        stable_id = entry.born_step, entry.born_label
        return Update(step, label, *stable_id, entry.first, size, entry.updates)

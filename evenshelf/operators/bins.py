"""The state of one scope's bins, carried by a task as it walks that scope's sorted rows."""

from collections.abc import Iterator
from typing import NamedTuple


class PlacementRange(NamedTuple):
    """Where some items of a run of equal weights go.

    For ``i`` below ``length``, item ``start + i * stride`` goes to bin ``bin + i // per_bin``.
    """

    start: int
    stride: int
    length: int
    bin: int
    per_bin: int


class FirstFitPacker:
    """First fit: the lowest bin with room, else a new bin, else the last of the lightest bins.

    Bin 0 exists from the start. Only loads are held, never items, and neighbouring bins that were
    filled alike are held once. Each step takes logarithmic time.
    """

    def __init__(
        self, capacity: float | None = None, max_bins: int | None = None
    ) -> None:
        self.capacity = capacity
        self.max_bins = max_bins
        self._n_bins = 1
        # Level k maps each aligned block of 2 ** k bins to the least load in it.
        self._least: list[dict[int, float]] = [{0: 0}]
        self._loads = self._least[0]
        self._below_root: list[dict[int, float]] = []
        # How many bins, from this one on, have its load. One if absent.
        self._alike: dict[int, int] = {}

    def restore(self, number: int, load: float) -> None:
        """Carry over a bin's load from earlier packing."""
        self._grow_to(number + 1)
        self._set(number, load)

    def place(self, weight: float) -> tuple[int, float]:
        """Place one item. Returns its bin and that bin's new load."""
        number = self._first_with_room(weight)
        if number is None:
            number = (
                self._lightest() if self._n_bins == self.max_bins else self._open(1)
            )
        load = self._loads[number] + weight
        self._set(number, load)
        return number, load

    def place_run(self, weight: int, count: int) -> Iterator[PlacementRange]:
        """Place ``count`` items of one integer weight exactly as ``place`` would, in bulk."""
        done = 0
        while done < count:
            left = count - done
            number = self._first_with_room(weight)
            if number is None and self._n_bins == self.max_bins:
                yield from self._deal(weight, done, count)
                return
            load = 0 if number is None else self._loads[number]
            per_bin = self._share(self.capacity - load, weight, left)
            if number is None:
                number = self._open(1 if self.max_bins else left // per_bin)
            alike = self._alike.get(number, 1)
            filled = self._alike[number] = min(alike, left // per_bin)
            if filled < alike:
                self._alike[number + filled] = alike - filled
                self._set(number + filled, load)
            self._set(number, load + per_bin * weight)
            yield PlacementRange(done, 1, filled * per_bin, number, per_bin)
            done += filled * per_bin

    @staticmethod
    def _share(room: int, weight: int, left: int) -> int:
        """How many of the items left go into one bin. An item that does not fit is alone there."""
        if weight > room:
            return 1
        return min(left, room // weight) if weight else left

    def _deal(self, weight: int, done: int, count: int) -> Iterator[PlacementRange]:
        """Give items to the lightest bin. Bins within one weight of it take turns in a cycle."""
        loads = self._loads
        while count - done > len(loads):
            order = sorted((load, -number) for number, load in loads.items())
            next_turn = (order[0][0] + weight, order[0][1])
            cycle = [-number for load, number in order if (load, number) <= next_turn]
            laps = (count - done) // len(cycle)
            if weight and len(cycle) < len(order):
                laps = min(laps, (order[len(cycle)][0] - loads[cycle[-1]]) // weight)
            laps = max(laps, 1)
            for turn, number in enumerate(cycle):
                self._set(number, loads[number] + laps * weight)
                yield PlacementRange(done + turn, len(cycle), laps, number, laps)
            done += laps * len(cycle)
        for item in range(done, count):
            yield PlacementRange(item, 1, 1, self.place(weight)[0], 1)

    def _first_with_room(self, weight: float) -> int | None:
        block, capacity = 0, self.capacity
        if self._least[-1][block] + weight > capacity:
            return None
        for level in self._below_root:
            block *= 2
            if block not in level or level[block] + weight > capacity:
                block += 1
        return block

    def _lightest(self) -> int:
        block, least = 0, self._least[-1][0]
        for level in self._below_root:
            block = 2 * block + (level.get(2 * block + 1) == least)
        return block

    def _open(self, n_bins: int) -> int:
        number = self._n_bins
        self._grow_to(number + n_bins)
        if n_bins > 1:
            self._alike[number] = n_bins
        self._set(number, 0)
        return number

    def _grow_to(self, n_bins: int) -> None:
        self._n_bins = max(self._n_bins, n_bins)
        while self._n_bins > 2 ** len(self._below_root):
            self._below_root.insert(0, self._least[-1])
            self._least.append(dict(self._least[-1]))

    def _set(self, number: int, load: float) -> None:
        for level in self._least:
            if level.get(number) == load:
                return
            level[number] = load
            if (sibling := level.get(number ^ 1, load)) < load:
                load = sibling
            number >>= 1

"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A
suffix is *L-type* if it is greater than the next suffix and *S-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. Sorted LMS suffixes induce the order
of the L-type suffixes in an ascending sweep, and those induce the S-type suffixes in a descending
sweep. LMS suffixes are sorted by recursing on the lexicographic names of the LMS substrings.

A sweep pops records from a disk-backed priority queue and pushes their predecessors. The text and
the arrays at each recursion level are memory-mapped files, so a task allocates only a few blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from panewise.llm.arrays import run_starts
from panewise.llm.disk_queue import DiskQueue, disk_array, spill_file, stable_order

# Record fields: sort key (twice the first symbol, plus one if the suffix seeds the sweep), suffix
# start position, LCP with the previous suffix, and run length of the first symbol.
_KEY, _POSITION, _COMMON, _RUN = range(4)

# Record widths. Sweeps that only name LMS substrings do not need the LCP fields.
_BARE, _FULL = 2, 4

_BLOCK = 1 << 17
_SAMPLES_PER_RANGE = 16
_RANGE_TABLE_THRESHOLD = 1024


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, block: int = _BLOCK
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the previous one in sorted order.

    Symbols must be less than ``alphabet_size``. LCP values are capped at ``max_lcp``.
    """
    return _SortLevel(text, alphabet_size, max_lcp, block).sort()


def stream_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, block: int = _BLOCK
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``sort_suffixes``, but yield batches in descending order without storing them."""
    for batch in _SortLevel(text, alphabet_size, max_lcp, block).descend():
        yield batch[:, _POSITION], batch[:, _COMMON]


class _SortLevel:
    """One recursion level, which sorts the input text or the parent level's LMS substring names."""

    def __init__(self, text: np.ndarray, alphabet_size: int, max_lcp: int, block: int):
        self._text = text
        self._alphabet = alphabet_size
        self._cap = max_lcp
        self._block = block
        self._dtype = np.int32 if max(len(text), alphabet_size) < 1 << 29 else np.int64

    def descend(self) -> Iterable[np.ndarray]:
        return (
            self._both_sweeps(self._sorted_valleys(), _FULL) if len(self._text) else ()
        )

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        end = len(self._text)
        suffix_array = disk_array(end, self._dtype)
        lcp = disk_array(end + 1, self._dtype)
        for batch in self.descend():
            start = end - len(batch)
            suffix_array[start:end] = batch[::-1, _POSITION]
            lcp[start + 1 : end + 1] = batch[::-1, _COMMON]
            end = start
        return suffix_array, lcp[:-1]

    def _blocks(self, length: int) -> Iterator[np.ndarray]:
        for start in range(0, length, self._block):
            yield np.arange(start, min(length, start + self._block))

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions, followed by the text length as a sentinel."""
        text = self._text
        lms = disk_array(len(text) // 2 + 1, self._dtype)
        count = 0
        edges = np.empty(0, np.int64)
        for start in range(0, len(text), self._block):
            part = text[start : start + self._block + 1]
            edges = np.concatenate(
                [edges[-1:], np.flatnonzero(part[1:] != part[:-1]) + start + 1]
            )
            is_descent = text[edges] < text[edges - 1]
            positions = edges[:-1][is_descent[:-1] & ~is_descent[1:]]
            lms[count : count + len(positions)] = positions
            count += len(positions)
        lms[count] = len(text)
        return lms[: count + 1]

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        lms = self._valleys()
        names, num_distinct = self._name_stretches(lms)
        if num_distinct < len(names):
            order, lcp = sort_suffixes(names, num_distinct, self._cap, self._block)
        else:
            order, lcp = (disk_array(len(names), self._dtype) for _ in range(2))
            for indices in self._blocks(len(names)):
                order[names[indices]] = indices

        for ranks in self._blocks(len(order)):
            curr = lms[order[ranks]]
            prev = lms[order[ranks - 1]]
            offset = np.minimum(lms[order[ranks] + lcp[ranks]] - curr, self._cap)
            seeds = self._seeds(curr)
            seeds[:, _COMMON] = offset + self._match(
                curr + offset, prev + offset, self._cap - offset
            )
            seeds[:, _RUN] += self._match(curr, curr + 1, self._cap)
            yield seeds

    def _name_stretches(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its dense rank; return the names and the distinct count."""
        count = len(lms) - 1
        names = disk_array(count, self._dtype)
        # LMS positions are never adjacent, so position // 2 is a unique index.
        lms_index = disk_array(len(self._text) // 2 + 1, self._dtype)
        for indices in self._blocks(count):
            lms_index[lms[indices] >> 1] = indices

        order, end = disk_array(count, self._dtype), count
        unsorted_seeds = (self._seeds(lms[indices]) for indices in self._blocks(count))
        for batch in self._both_sweeps(unsorted_seeds, _BARE):
            s_type = batch[:, _POSITION][batch[:, _KEY] & 1 == 0]
            batch_lms = s_type[
                self._text.take(s_type - 1, mode="clip") > self._text.take(s_type)
            ]
            order[end - len(batch_lms) : end] = lms_index.take(batch_lms[::-1] >> 1)
            end -= len(batch_lms)

        num_distinct = 0
        for ranks in self._blocks(count):
            curr, prev = order[ranks], order[ranks - 1]
            length, prev_length = (
                lms[index + 1] - lms[index] + 1 for index in (curr, prev)
            )
            lcp = self._match(lms[curr], lms[prev], length * (length == prev_length))
            dense_ranks = num_distinct + np.cumsum((lcp < length) | (ranks == 0))
            names[curr], num_distinct = dense_ranks - 1, int(dense_ranks[-1])
        return names, num_distinct

    def _match(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of the suffixes at each pair of positions, capped at ``limit``."""
        limit = np.minimum(limit, len(self._text) - np.maximum(left, right))
        lcp = np.zeros(len(left), self._dtype)
        active = np.flatnonzero(limit > 0)
        depth = 0
        while len(active):
            tail, depth = self._text[depth:], depth + 1
            active = active[
                tail.take(left.take(active)) == tail.take(right.take(active))
            ]
            lcp[active] = depth
            active = active[limit.take(active) > depth]
        return lcp

    def _keys(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        symbols = self._text.take(positions).astype(self._dtype, copy=False)
        return 2 * (self._alphabet - 1 - symbols if descending else symbols)

    def _seeds(self, positions: np.ndarray) -> np.ndarray:
        seeds = np.ones((len(positions), 4), self._dtype)
        seeds[:, _KEY], seeds[:, _POSITION] = (
            self._keys(positions, False) + 1,
            positions,
        )
        return seeds

    def _both_sweeps(
        self, lms_seeds: Iterable[np.ndarray], width: int
    ) -> Iterator[np.ndarray]:
        """Yield all suffixes in descending order, as far as the LMS seed order determines it."""

        def iter_ascending_seeds() -> Iterator[np.ndarray]:
            # The empty suffix sorts first, so treat the last suffix as already induced by it.
            last_suffix = self._seeds(np.array([len(self._text) - 1]))
            last_suffix[:, _KEY] -= 1
            yield last_suffix
            yield from lms_seeds

        def iter_descending_seeds() -> Iterator[np.ndarray]:
            l_type = disk_array(len(self._text) + 1, self._dtype, width)
            count = 0
            for batch in self._sweep(iter_ascending_seeds(), False, width):
                induced = batch.compress(batch[:, _KEY] & 1 == 0, axis=0)
                l_type[count : count + len(induced)] = induced
                count += len(induced)
            for end in range(count, 0, -self._block):
                reversed_block = l_type[max(0, end - self._block) : end + 1][::-1]
                seeds = reversed_block[1:].copy()
                seeds[:, _KEY] = 2 * self._alphabet - 1 - seeds[:, _KEY]
                if width == _FULL:
                    seeds[:, _COMMON] = reversed_block[:-1, _COMMON]
                yield seeds

        return self._sweep(iter_descending_seeds(), True, width)

    def _sweep(
        self, seeds: Iterable[np.ndarray], descending: bool, width: int
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and all induced records in sorted order, one key range at a time."""
        propagator = (
            _LcpPropagator(self._alphabet, self._cap, self._dtype)
            if width == _FULL
            else None
        )
        with spill_file() as file:
            queue = DiskQueue(
                file, self._key_ranges(descending), (self._dtype, width), self._block
            )
            for block in seeds:
                queue.push(block[:, :width])
            for popped, key_limit in queue.drain():
                batch, depths = self._completed(popped, descending, key_limit)
                sources, induced = self._induce(batch, descending, 2 * self._alphabet)
                if propagator:
                    symbols = induced[:, _KEY] >> 1
                    induced[:, _COMMON] = propagator.advance(
                        batch, depths, sources, symbols
                    )
                queue.push(induced[len(batch) - len(popped) :])
                yield batch

    def _induce(
        self, batch: np.ndarray, descending: bool, key_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return source indices and induced records for keys below ``key_limit``, in key order."""
        predecessors = batch[:, _POSITION] - 1
        keys = self._keys(predecessors, descending)
        sources = np.flatnonzero(
            (keys >= batch[:, _KEY]) & (keys < key_limit) & (predecessors >= 0)
        )
        sources = sources.take(stable_order(keys.take(sources)))
        induced = batch.take(sources, axis=0)
        keys = keys.take(sources)
        if batch.shape[1] == _FULL:
            induced[:, _RUN] = induced[:, _RUN] * (keys == induced[:, _KEY]) + 1
        induced[:, _KEY] = keys
        induced[:, _POSITION] -= 1
        return sources, induced

    def _completed(
        self, popped: np.ndarray, descending: bool, key_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend a batch with the records induced in its own key range; also return their depths.

        These records would have been queued in the order of their sources, which may themselves be
        induced in this range. Pointer doubling on the source chains finds that order without the
        queue. A record's depth is the number of induction steps from a popped record.
        """
        generations = [popped]
        sources = [np.arange(len(popped))]
        count = len(popped)
        while len(latest := generations[-1]):
            local_sources, induced = self._induce(latest, descending, key_limit)
            sources.append(local_sources + count - len(latest))
            generations.append(induced)
            count += len(induced)
        depths = np.repeat(
            np.arange(len(generations), dtype=np.int32), list(map(len, generations))
        )
        if count == len(popped):
            return popped, depths

        batch = np.concatenate(generations)
        parent = np.concatenate(sources)
        num_popped = len(popped)
        order = stable_order(batch[:, _KEY])
        slots = np.flatnonzero(order >= num_popped)
        ranks = np.empty(count, np.int64)
        ranks[order] = np.arange(count)
        tied = order.take(slots)
        sort_keys = batch[:, _KEY][tied]
        while len(tied):
            group_starts = run_starts(sort_keys)
            sizes = np.diff(group_starts, append=len(tied))
            order[slots], ranks[tied] = tied, slots.take(group_starts).repeat(sizes)
            unresolved = np.flatnonzero(sizes.repeat(sizes) > 1)
            slots = slots.take(unresolved)
            tied = tied.take(unresolved)
            sort_keys = ranks.take(tied) * count + ranks.take(parent.take(tied))
            parent[tied] = parent.take(parent.take(tied))
            refined_order = sort_keys.argsort()
            sort_keys = sort_keys.take(refined_order)
            tied = tied.take(refined_order)
        return batch.take(order, axis=0), depths.take(order)

    def _key_ranges(self, descending: bool) -> np.ndarray:
        """Return bounds for key ranges of about one block each. Frequent symbols get their own."""
        sample_size = _SAMPLES_PER_RANGE * len(self._text) // self._block
        positions = np.random.default_rng(0).integers(len(self._text), size=sample_size)
        bounds = np.sort(self._keys(np.sort(positions), descending))[
            ::_SAMPLES_PER_RANGE
        ]
        hot_keys = bounds[1:][bounds[1:] == bounds[:-1]]
        return np.unique(
            np.r_[0, bounds, hot_keys + 1, hot_keys + 2, 2 * self._alphabet]
        )


class _LcpPropagator:
    """Propagates LCP values through a sweep.

    The LCP of two suffixes induced consecutively for a symbol is one plus the minimum LCP between
    their sources. Earlier batches only need to be retained as a monotonic stack of minima.
    """

    def __init__(self, alphabet_size: int, max_lcp: int, dtype: type):
        # Rank 0 is the empty suffix, which acts as the initial source for every symbol.
        self._cap, self._seen = max_lcp, 1
        self._last_source = disk_array(alphabet_size, dtype)
        self._ranks = np.empty(0, np.int64)
        self._minima = np.empty(0, np.min_scalar_type(max_lcp + 1))
        self._last = np.full(4, -1, dtype)

    def advance(
        self,
        batch: np.ndarray,
        depths: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Finalize the batch's LCP values in place and return those of the records it induces.

        The leading induced records are already in the batch, at the rows with nonzero ``depths``.
        """
        in_batch = np.flatnonzero(depths > 0)
        batch[in_batch, _COMMON] = self._cap
        self._settle_borders(batch)
        stack_size = len(self._ranks)
        lcp = np.concatenate(
            [self._minima, batch[:, _COMMON].astype(self._minima.dtype)]
        )
        ends = sources + (stack_size + 1)
        starts = np.empty_like(ends)
        starts[1:] = ends[:-1]
        heads = run_starts(symbols)
        starts[heads] = self._ranks.searchsorted(
            self._last_source[symbols[heads]], "right"
        )
        self._last_source[symbols[heads - 1]] = self._seen + sources[heads - 1]

        def relax_lcp(indices: np.ndarray) -> bool:
            positions = in_batch.take(indices) + stack_size
            old_lcp = lcp.take(positions)
            new_lcp = _range_minima(lcp, starts.take(indices), ends.take(indices)) + 1
            lcp[positions] = np.minimum(old_lcp, new_lcp)
            return (new_lcp < old_lcp).any()

        # Records induced within the batch depend on each other, so relax them to a fixed point.
        # Most rounds only touch the few records with a high induction depth.
        while relax_lcp(active := np.arange(len(in_batch))):
            rounds = 1
            while relax_lcp(
                active := active[depths.take(in_batch.take(active)) > rounds]
            ):
                rounds += 1
        batch[in_batch, _COMMON] = lcp.take(in_batch + stack_size)

        min_idx = len(lcp) - 1 - run_starts(np.minimum.accumulate(lcp[::-1]))[::-1]
        split = min_idx.searchsorted(stack_size)
        self._ranks = np.concatenate(
            [self._ranks[:split], min_idx[split:] + (self._seen - stack_size)]
        )
        self._minima, self._seen = lcp[min_idx], self._seen + len(batch)
        return np.minimum(_range_minima(lcp, starts, ends) + 1, self._cap)

    def _settle_borders(self, batch: np.ndarray) -> None:
        """Set boundary LCPs: 0 between symbols, the shorter run at a symbol's L/S-type boundary."""
        boundaries = run_starts(batch[:, _KEY])
        curr = batch.take(boundaries, axis=0)
        prev = batch.take(boundaries - 1, axis=0)
        prev[0] = self._last
        key_xor = curr[:, _KEY] ^ prev[:, _KEY]
        min_run = np.minimum(np.minimum(curr[:, _RUN], prev[:, _RUN]), self._cap)
        batch[boundaries, _COMMON] = np.where(
            key_xor, min_run * (key_xor == 1), curr[:, _COMMON]
        )
        self._last = batch[-1]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, using a sparse table when there are many queries."""
    size = len(values)
    if len(starts) <= _RANGE_TABLE_THRESHOLD:
        all_but_last = np.minimum.reduceat(
            values, np.stack([starts, ends - 1], axis=1).ravel()
        )
        return np.minimum(all_but_last[::2], values.take(ends - 1))
    table = np.empty((size.bit_length(), size), values.dtype)
    table[0] = row = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        row = np.minimum(row[:-half], row[half:], out=table[level, : len(row) - half])
    levels = np.frexp((ends - starts).astype(np.float32))[1] - 1
    offsets = levels * size
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )

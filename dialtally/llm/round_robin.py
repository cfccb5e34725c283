"""Closed-form deficit round-robin scheduling over token queues.

In each cycle, a queue's deficit grows by its quantum, the queue sends as many whole tokens as the deficit
covers, and the fractional remainder carries over (Shreedhar and Varghese, "Efficient Fair Queuing using Deficit
Round Robin", 1995). After `n` cycles a queue has therefore sent `floor(n * quantum)` tokens, capped at its size.
This lets each task compute the deficits at its own stream offset without waiting for earlier tasks.
"""

from collections.abc import Sequence

import numpy as np

# Quanta and deficits are fixed-point values in units of 2**-16 tokens, so all tasks compute identical results.
FRACTION_BITS = 16

_WINDOWS_PER_BATCH = 2048


class DeficitRoundRobin:
    """A schedule that interleaves queues of the given `sizes` into one stream of `window`-token windows.

    Each cycle is one window long and is allocated by `shares`, with a minimum of one token per queue. Once a
    queue is exhausted, the remaining queues keep their relative proportions.
    """

    def __init__(self, sizes: Sequence[int], shares: Sequence[float], window: int):
        self.window = window
        self.sizes = np.array(sizes, np.int64)
        self.quanta = np.round(
            np.maximum(np.array(shares) * window, 1) * 2**FRACTION_BITS
        ).astype(np.int64)
        self._cycles_to_dry = -(-(self.sizes << FRACTION_BITS) // self.quanta)

    def window_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the window index of the token at each (queue, position) pair."""
        cycles = (((positions + 1) << FRACTION_BITS) - 1) // self.quanta[queues]
        sent = self._sent_in(
            cycles[:, None] + (np.arange(len(self.sizes)) < queues[:, None])
        )
        return (
            sent.sum(axis=1) - sent[np.arange(len(queues)), queues] + positions
        ) // self.window

    def turns(self, queues: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """For each (queue, window) pair, return its tokens' begin and end in the queue and offset in the window."""
        segments = np.empty((3, len(queues)), np.int64)
        for begin in range(0, len(queues), _WINDOWS_PER_BATCH):
            batch = slice(begin, begin + _WINDOWS_PER_BATCH)
            boundaries, inverse = np.unique(
                np.stack([windows[batch], windows[batch] + 1]), return_inverse=True
            )
            sent = self._sent_before(boundaries * self.window)
            prefix_sums = sent.cumsum(axis=1) - sent
            begin_index, end_index = (
                (boundary, queues[batch]) for boundary in inverse.reshape(2, -1)
            )
            segments[:, batch] = (
                sent[begin_index],
                sent[end_index],
                prefix_sums[end_index] - prefix_sums[begin_index],
            )
        return segments

    def _sent_in(self, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue sends in the given number of full cycles."""
        return np.minimum(
            np.minimum(cycles, self._cycles_to_dry) * self.quanta >> FRACTION_BITS,
            self.sizes,
        )

    def _sent_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before each stream position."""
        # Stream length is linear between the cycles where queues are exhausted, to within one token per queue.
        breakpoints = np.unique(
            [0, *self._cycles_to_dry, *np.maximum(self._cycles_to_dry - 1, 0)]
        )
        lengths = self._sent_in(breakpoints[:, None]).sum(axis=1)
        tolerance = len(self.sizes) + 1
        low = np.interp(positions - tolerance, lengths, breakpoints).astype(np.int64)
        high = np.interp(positions + tolerance, lengths, breakpoints).astype(np.int64)
        while (low < high).any():
            mid = (low + high + 1) // 2
            reached = self._sent_in(mid[:, None]).sum(axis=1) <= positions
            low = np.where(reached, mid, low)
            high = np.where(reached, high, mid - 1)

        sent = self._sent_in(low[:, None])
        cycle_tokens = self._sent_in(low[:, None] + 1) - sent
        remaining = (positions - sent.sum(axis=1))[:, None] - (
            cycle_tokens.cumsum(axis=1) - cycle_tokens
        )
        return sent + np.clip(remaining, 0, cycle_tokens)

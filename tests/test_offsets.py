"""Redelivered messages are told apart by intervals of offsets."""

import random

import numpy as np

from tidings.streaming import offsets


def test_intervals_match_a_set():
    rng = random.Random(5)
    for _ in range(40):
        seen, starts, ends = set(), np.array([], np.int64), np.array([], np.int64)
        for _ in range(12):
            batch = np.array(sorted({rng.randrange(60) for _ in range(rng.randint(1, 12))}), np.int64)
            rng.shuffle(batch)
            known = offsets.is_seen(batch, starts, ends)
            assert known.tolist() == [o in seen for o in batch.tolist()]
            if not known.all():
                starts, ends = offsets.add_offsets(starts, ends, batch[~known])
            seen |= set(batch.tolist())
            held = [o for a, b in zip(starts, ends) for o in range(a, b + 1)]
            assert held == sorted(seen) and (starts[1:] > ends[:-1] + 1).all()

"""What a task gathers before it sends values on stays small beside an executor's memory."""

import tracemalloc

import numpy as np

from eventmart.llm.exchange import GATHERED, _send
from eventmart.llm.passages import _settle_blocks


def test_sending_gathered_values_takes_little_memory():
    random = np.random.default_rng(1)
    tracemalloc.start()
    try:
        held = [
            (i, 7919 * i, random.integers(0, 2**64 - 1, 300, dtype=np.uint64), np.arange(300)) for i in range(GATHERED // 300)
        ]
        sent = _send(held, _settle_blocks(25), 8, False)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent.num_rows == 256
    assert peak < 100_000_000

import random

import numpy as np

from tagwave.llm import suffix_merge


def test_merge_equals_sorting_everything():
    rnd = random.Random(2)
    for count in (1, 2, 3, 5, 8, 13):
        runs, everything = [], []
        for _ in range(count):
            keys = sorted(bytes(rnd.choice(b"\0ab\xff") for _ in range(6)) for _ in range(rnd.choice([0, 1, 40])))
            matrix = np.frombuffer(b"".join(keys), dtype=np.uint8).reshape(-1, 6)
            shared, rest = suffix_merge.front_code(matrix)
            assert (suffix_merge.front_decode(shared, rest, 6) == matrix).all()
            runs.append((matrix, shared))
            everything += keys
        order, shared = suffix_merge.merge(runs)
        merged = [everything[i] for i in order]
        assert merged == sorted(everything)
        for i in range(1, len(merged)):
            same = next((k for k in range(6) if merged[i][k] != merged[i - 1][k]), 6)
            assert shared[i] == same

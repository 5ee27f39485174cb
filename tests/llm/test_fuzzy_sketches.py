"""Sketches of lines tell long lines apart."""

import random

import numpy as np
import pyarrow as pa

from tabsight.llm.fuzzy_lines import WORDS, _sketched


def test_sketches_rule_out_long_lines_with_nothing_in_common():
    draw = random.Random(2)
    lines = ["".join(draw.choices("abcdefgh ", k=900)) for _ in range(20)]
    batch = pa.RecordBatch.from_pydict({"line_id": list(range(20)), "line": lines})
    found, = _sketched(iter([batch]))
    words = np.column_stack([found.column(f"w{k}").to_numpy() for k in range(WORDS)]).view(np.uint8)
    sizes = found.column("size").to_numpy()
    for i in range(1, 20):
        differ = int(np.unpackbits(words[i] ^ words[0]).sum())
        assert 9 * differ > sizes[i] + sizes[0]

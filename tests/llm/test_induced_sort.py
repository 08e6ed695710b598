import subprocess
import sys
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quartermill.llm import disk_queue, induction
from quartermill.llm.disk_queue import Tape, concat_records, create_sort_queue
from quartermill.llm.induced_sort import sort_suffixes
from tests.llm.support import generate_text

# Prints the growth in peak RSS during a sort, in bytes, including memory-mapped pages.
SORT_MEASUREMENT_SCRIPT = """
import re, sys
import numpy as np
from quartermill.llm import disk_queue
from quartermill.llm.induced_sort import sort_suffixes

def resident(field):
    return 1024 * int(re.search(field + r":\\s*(\\d+)", open("/proc/self/status").read())[1])

def sort(size):
    symbols, rng = disk_queue.Tape(np.int16), np.random.default_rng(0)
    for start, stop in disk_queue.blocks(size):
        symbols.append(rng.integers(1, 27, stop - start))
    symbols.append(np.zeros(1))
    return symbols, sort_suffixes(symbols, 27, 200)

disk_queue.BLOCK, disk_queue.FAN_OUT = 2048, 8
sort(5_000)
# NumPy keeps seven freed buffers of each small size. Filled now, they belong to the baseline.
[np.empty(size, np.uint8) for size in range(1024) for _ in range(7)]
open("/proc/self/clear_refs", "w").write("5")
before = resident("VmRSS")
symbols, suffixes = sort(int(sys.argv[1]))
print(resident("VmHWM") - before)
sampled = suffixes.look_up(np.arange(0, len(suffixes), 5000), 1)["position"].ravel().tolist()
heads = [symbols.read(start, start + 40).tolist() for start in sampled]
assert heads == sorted(heads, reverse=True)
"""


def assert_matches_naive_sort(text, max_prefix, block_size):
    text = bytes([*text, 0])
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = (text[start : start + max_prefix] for start in order)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    with patch.object(disk_queue, "BLOCK", block_size):
        symbols = Tape(np.uint8)
        symbols.append(np.frombuffer(text, np.uint8))
        suffixes = sort_suffixes(symbols, max(text) + 1, max_prefix)
    assert suffixes.read(0, len(text)).tolist() == list(zip(order, [0, *expected_lcp]))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(st.integers(-3, 9)), max_size=6),
    st.integers(-4, 10),
    st.integers(1, 5),
)
def test_queue_sort_is_stable(batches, cutoff, block_size):
    fields, records = [("priority", np.int32), ("arrival", np.int32)], []
    with patch.object(disk_queue, "BLOCK", block_size):
        queue = create_sort_queue(fields, "priority", 2, 4)
        for priorities in batches:
            new_records = [
                (priority, len(records) + n) for n, priority in enumerate(priorities)
            ]
            queue.push(np.array(new_records, fields))
            records += new_records
        first, rest = (
            concat_records(queue.drain(*args), fields).tolist()
            for args in ([cutoff], [])
        )
    assert first + rest == sorted(records)
    assert len(first) == sum(priority < cutoff for priority, _ in records)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.integers(1, 4),
    st.integers(1, 20),
    st.sampled_from([2, 7, 1000]),
)
@example([2] * 300 + [1] + [2] * 200 + [3], 2, 20, 1000)
@example([2] * 1500 + [1] + [2] * 1200 + [3], 1, 2000, 1000)
@example(
    [*range(1, 40), *range(40, 2, -1), *range(1, 30), *range(30, 2, -1)], 2, 100, 7
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    pattern, repeats, max_prefix, block_size
):
    assert_matches_naive_sort(pattern * repeats, max_prefix, block_size)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(1, 25)), max_size=20),
    st.integers(3, 40),
)
def test_sorts_runs_exceeding_tuple_capacity_or_generation_limit(runs, block_size):
    with patch.object(induction, "MAX_GENERATIONS", 6):
        assert_matches_naive_sort(
            [symbol for symbol, n in runs for _ in range(n)], 30, block_size
        )


@pytest.mark.parametrize("max_prefix", [1, 7, 8, 200, 2000])
def test_lcp_values_propagate_through_deep_recursion(max_prefix):
    # The reduced string of a Fibonacci word is another Fibonacci word at every recursion level.
    prev_word, word = [1], [1, 2]
    while len(word) < 1500:
        prev_word, word = word, word + prev_word
    assert_matches_naive_sort(word, max_prefix, 64)


def test_induction_passes_make_few_text_lookups(monkeypatch):
    lookup_positions = []
    original_look_up = induction.DiskText.look_up

    def spy_look_up(text, starts, width):
        lookup_positions.extend(starts)
        return original_look_up(text, starts, width)

    monkeypatch.setattr(induction.DiskText, "look_up", spy_look_up)
    text = generate_text(0, 3000).encode()
    assert_matches_naive_sort(text, 200, 512)
    assert len(lookup_positions) < len(text) / 500


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the process's memory from /proc"
)
def test_peak_memory_growth_is_a_fraction_of_shard_size():
    n_symbols = 8_000_000
    root = Path(disk_queue.__file__).parents[2]
    command = [sys.executable, "-c", SORT_MEASUREMENT_SCRIPT, str(n_symbols)]
    rss_growth = int(
        subprocess.run(command, cwd=root, capture_output=True, check=True).stdout
    )
    assert rss_growth < n_symbols * np.int16().nbytes / 4

"""Token files and packed sequences against the tokenizers' own output."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm.packing import near_equal_windows, windows_within


def encoded(path: str, text: str | None, end: int) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_differencing_deals_every_item_once_and_evenly():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 100, 200).tolist()
    windows = near_equal_windows(lengths, 20)
    assert sorted(i for w in windows for i in w) == list(range(200))
    totals = [sum(lengths[i] for i in w) for w in windows]
    assert max(totals) - min(totals) <= 5
    assert [sum([600, 600, 600][i] for i in w) for w in windows_within([600, 600, 600], 1024)] == [600, 600, 600]
    assert windows_within([1024], 1024) == [[0]]

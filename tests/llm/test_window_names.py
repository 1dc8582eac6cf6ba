import random

import numpy as np

from quarry.llm import repeats
from quarry.llm.words import WordHashes, scrambled


def test_a_window_has_one_name_in_any_surroundings():
    draw = random.Random(3)
    numbers = lambda n: [draw.randrange(1, 40) for _ in range(n)]
    for _ in range(400):
        run = draw.randint(2, 12)
        before = draw.randint(0, 13 - run)
        passage = numbers(before) + [0] * run + numbers(13 - run - before)
        names = set()
        for _ in range(12):
            lead = draw.choice([numbers(20), numbers(8) + [0] * 12, [0] * 20, [5] * 20])
            words = scrambled(np.array(lead + passage + draw.choice([numbers(20), [0] * 20, [5] * 20]), np.uint64))
            names.add(int(repeats.window_names(words)[20]))
        assert len(names) == 1, passage


def test_windows_are_compared_by_whole_fingerprints(monkeypatch):
    monkeypatch.setattr(repeats, "window_names", lambda words, window: np.ones(len(words) - window + 1, np.uint64))
    # Fingerprints that differ in their highest bits only.
    monkeypatch.setattr(repeats, "gram_hashes", lambda words, window: np.arange(len(words) - window + 1, dtype=np.uint64) << np.uint64(48))
    text = " ".join(map(str, range(13)))
    rows = list(repeats.sent_windows(np.array([1, 2]), [text, text], WordHashes(), 1, 13))
    assert len(repeats.repeats_in([row[1:] for row in rows])[0]) == 0

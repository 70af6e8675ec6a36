"""Word hashes, the automaton and the space-filling curve against plain versions."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa

from panelkit.llm import words as W
from panelkit.llm.neighbours import hilbert_keys
from panelkit.llm.secrets import Scanner


def test_words_are_split_and_hashed_like_a_regular_expression(monkeypatch):
    monkeypatch.setattr(W, "PIECE", 64)
    rng = random.Random(1)
    texts = ["".join(rng.choice(" aB\tÉc\n") for _ in range(rng.randint(0, 40))) for _ in range(300)] + [None, "", "x" * 200]
    hashes, starts, ends, bounds = W.hash_words(*W.text_buffers(pa.array(texts)))
    known, at = {}, 0
    for k, text in enumerate(texts):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        assert bounds[k + 1] - bounds[k] == len(words)
        for word in words:
            assert known.setdefault(word, hashes[at]) == hashes[at]
            assert ends[at] - starts[at] == len(word.encode())
            at += 1
    assert len(set(known.values())) == len(known)


def test_curve_visits_every_cell_and_only_steps_to_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert len(np.unique(path, axis=0)) == 512
    assert np.abs(np.diff(path, axis=0)).sum(axis=1).max() == 1


#: The basic rules as regular expressions: pattern, group whose length counts, least length.
PLAIN = (
    (rb"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    (rb"AKIA[A-Z0-9]+", 0, 18),
    (rb"[0-9a-f]+", 0, 16),
)


def test_scanner_agrees_with_regular_expressions():
    # Made-up fragments of credentials, joined at random.
    parts = ["token", "secret", "api_key", "PassWord", "=", ":", '"', " ", "abc", "AKIA", "A1B2C3", "0123456789abcdef", "é", "to", "ABCDEFGHIJKLMNOP"]
    rng, scanner = random.Random(3), Scanner()
    for _ in range(5000):
        data = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14))).encode()
        plain = [(m.start(), k, m.end()) for k, (p, group, least) in enumerate(PLAIN) for m in re.finditer(p, data) if len(m[group]) >= least]
        assert [s for s in scanner.scan(data) if s[1] < 3] == sorted(plain)

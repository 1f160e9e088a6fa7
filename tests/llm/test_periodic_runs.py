"""Periodic runs against a scan of every period, on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from paddock.llm.periodic_runs import find_runs, periodic_runs, run_summary


def _scan(words):
    """All runs by comparing the words with themselves shifted by every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            if words[i] != words[i + period]:
                i += 1
                continue
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _text(rng, size, variety):
    words = []
    while len(words) < size:
        unit = [rng.choice("abcdefghij"[:variety]) for _ in range(rng.randrange(1, 12))]
        words += (unit * rng.choice([1, 3, 5, 9]))[: rng.randrange(1, 80)]
    return words


def test_runs_equal_a_scan_of_all_periods():
    rng = random.Random(1)
    for _ in range(60):
        texts = [_text(rng, rng.choice([0, 5, 30, 150, 400]), rng.choice([1, 2, 3, 10])) for _ in range(rng.randrange(8))]
        numbers = [np.array([ord(w) - 97 for w in t], dtype=np.int64) for t in texts]
        for text, runs in zip(texts, find_runs(numbers)):
            assert [tuple(r) for r in runs.tolist()] == _scan(text)


def test_rows(spark):
    rng = random.Random(2)
    texts = [" \t".join(_text(rng, 120, 4)) for _ in range(20)]
    texts += [None, "", " \n", "one", "x " * 3000, "é b c " * 9, texts[0]]
    # "runs" and "id" clash with columns made on the way.
    docs = spark.createDataFrame([(i or None, t, "r", 1.0) for i, t in enumerate(texts)], "doc_id int, text string, runs string, id double")
    found = periodic_runs(docs)
    rows = {r.doc_id or 0: r for r in run_summary(found).collect()}
    collapsed = {r.doc_id or 0: r.collapsed for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = _scan(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert collapsed[i] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert (rows[i].n_runs, rows[i].runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (rows[i].start, rows[i].length, rows[i].period) == best
        assert rows[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs(docs.limit(0)).count() == 0

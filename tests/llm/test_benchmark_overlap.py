"""Benchmark overlaps against a search of every window, on small invented texts."""

from __future__ import annotations

import random
import re

from paddock.llm import benchmark_overlap as bo

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _hits(text, items):
    words, hit, held = _words(text), set(), set()
    for item, benchmark in items:
        other = _words(benchmark)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                held.add(str(item))
    return hit, sorted(held)


def _tables(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "naïve"]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, sentence(n)) for i, n in enumerate([25, 10, 11, 40, 60])]
    items += [(9, "Rare Trio here"), (10, ""), (11, None), (12, "Single!"), (13, items[0][1]), (1, "again " + sentence(12))]
    texts = [sentence(rng.randrange(1, 50)) for _ in range(20)]
    texts += [sentence(7) + ", " + items[k][1].upper().replace(" ", " - ") + ". " + sentence(5) for k in range(5)]
    texts += [" ".join(items[3][1].split()[a:b]) for a, b in ((0, 9), (5, 15), (0, 40))]
    texts += [None, "", "...", "a rare, trio; HERE (now)", "single", items[4][1] * 1, items[4][1], "  tail " + items[1][1] + " \n"]
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, _key int")
    return docs, spark.createDataFrame(items, "item_id int, text string"), rows, items


def test_overlaps_equal_a_search_of_every_window(spark):
    docs, benchmark, rows, items = _tables(spark)
    found = bo.find_overlaps(docs, benchmark).collect()
    assert len(found) == len(rows)
    for r in found:
        hit, held = _hits(r.row.text, items)
        assert (r.n_words, set(r.hit_words), r["items"]) == (len(_words(r.row.text)), hit, held), r.row.text
        assert len(r.hit_words) == len(hit)


def test_removal(spark):
    docs, benchmark, rows, items = _tables(spark)
    clean = bo.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    key = lambda row: tuple(map(str, row))
    assert sorted(map(key, clean.collect())) == sorted(key(r) for r in rows if not _hits(r[1], items)[0])
    cut = bo.remove_passages(docs, benchmark)
    assert cut.columns == docs.columns
    texts = {r.doc_id or 0: r.text for r in cut.collect()}
    for i, text, *_ in rows:
        hit, _ = _hits(text, items)
        if not hit:
            assert texts[i or 0] == text
        else:
            assert _words(texts[i or 0]) == [w for k, w in enumerate(_words(text)) if k not in hit]
    assert texts[len(rows) - 2] == "  tail \n"


def test_empty_tables(spark):
    docs, benchmark, rows, _ = _tables(spark)
    assert bo.find_overlaps(docs.limit(0), benchmark).count() == 0
    assert bo.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)

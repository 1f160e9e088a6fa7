"""Peak audiences against a count per second, nearest names against all distances."""

from __future__ import annotations

import random

from paddock.plans import offers
from paddock.plans.markets import nearest_names, peak_viewers


def test_peaks_equal_a_count_of_every_second(spark):
    rng = random.Random(8)
    # One race holds most views, one fan appears everywhere, and views touch, overlap and repeat.
    views = [
        (rng.choice(["hot"] * 8 + ["b", "", None]), rng.choice(["f0"] * 3 + [f"f{i}" for i in range(30)]), s := rng.randrange(200), s + rng.randrange(1, 40))
        for _ in range(900)
    ]
    views += views[:50] + [("long", "f1", 5, 10**11), ("long", "f2", 7, 8), ("long", "f2", 8, 9)]
    expected = {}
    for race in {v[0] for v in views}:
        counts = [(-len({f for r, f, s, e in views if r == race and s <= t < e}), t) for t in range(300)]
        expected[race] = (-min(counts)[0], min(counts)[1])
    table = spark.createDataFrame(views, "RaceID string, FanID string, start long, end long")
    assert {r.RaceID: (r.peak_viewers, r.second) for r in peak_viewers(table).collect()} == expected
    assert peak_viewers(table.limit(0)).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_all_distances(spark):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))
    names = {word(rng.randrange(1, 30)) for _ in range(60)} | {"x" * 90, "q"}
    known = {word(rng.choice([1, 7, 8, 20])) for _ in range(25)}
    tables = [
        spark.createDataFrame([(n, n) for n in sorted(values)], f"{column} string, plain string")
        for values, column in ((names, "name"), (known, "known_name"))
    ]
    found = {r.name: (r.distance, r.known_name) for r in nearest_names(*tables).collect()}
    assert found == {n: min((_distance(n, k), k) for k in known) for n in names}
    assert {(r.known_name, r.distance) for r in nearest_names(tables[0], tables[1].limit(0)).collect()} == {(None, None)}


def test_suggestions_do_not_depend_on_how_sets_are_dealt(spark, monkeypatch):
    rng = random.Random(5)
    watched = {(f"f{fan}", f"r{rng.randrange(9)}") for fan in range(60) for _ in range(rng.randrange(1, 6))}
    table = spark.createDataFrame(sorted(watched), "FanID string, RaceID string")
    whole = sorted(map(tuple, offers.suggest_races(table).collect()))
    monkeypatch.setattr(offers, "TASTES_PER_TASK", 5)
    assert whole and sorted(map(tuple, offers.suggest_races(table).collect())) == whole

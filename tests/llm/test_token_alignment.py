"""Token alignment against a version that compares every pair of tokens, on small invented rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import token_alignment as ta

# Invented texts with runs of spaces, marks of the tokenizers themselves and odd characters.
TEXTS = [
    "a  b", "  lead and trail  \n", "tabs\tand\nlines \n next", "naïve café – 東京 𐍈", "<s> <|endoftext|> </s>", "", None,
    "x▁y", "don't we'll 12,345.67", "\x00 \x1f x\x85 y \xa0 z", "　wide  em", " ", "\n", "ﬁ Ⅳ é é",
    "aaaaaaaaaaaaaaaa" * 20, "don't we'll 12,345.67",
]


def _texts():
    rng = random.Random(5)
    alphabet = ["ab", "the", " ", "  ", "\n", ".", "ing", "7", "É", "'s", ",", " of", "\t"]
    return TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(60)]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, ta.BYTE_TOKENIZER), os.path.join(folder, ta.PIECE_TOKENIZER)


def _expected(texts, paths):
    """Per text (n_a, n_b, groups, links) from the tokenizers' own calls."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    symbols = ta.byte_symbols()
    for text in texts:
        left = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        right = b.encode(text) if text else []
        sides = [
            [(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in left],
            [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, b.id_to_piece(i)) for i in right)],
        ]
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in sides):
            yield 0, 0, "", Counter()
            continue
        spans = []
        for side in sides:
            at, found = 0, []
            for i, token in side:
                found.append((at, at + len(token), i))
                at += len(token)
            spans.append(found)
        borders = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [
            "|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
            for low, high in zip([0, *borders], borders)
        ]
        links = Counter((i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e)
        yield len(left), len(right), ";".join(groups), links


def test_alignment_equals_all_pairs(spark, paths):
    texts = _texts()
    # "groups" and "a" clash with result columns on purpose.
    docs = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, a int")
    expected = list(_expected(texts, paths))
    held = Counter(pair for *_, links in expected for pair in links)
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    aligned = ta.align_tokens(docs, *paths)
    rows = {r.doc_id or 0: r for r in aligned.collect()}
    support = {r.doc_id or 0: r for r in ta.with_link_support(aligned).collect()}
    assert len(rows) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        assert (rows[i].n_a, rows[i].n_b, rows[i].groups) == (n_a, n_b, groups), texts[i]
        assert Counter({(x.a, x.b): x.links for x in rows[i].links}) == links
        assert rows[i].n_links == sum(links.values())
        assert rows[i].n_groups == (groups.count(";") + 1 if groups else 0)
        assert support[i].count_sum == sum(held[p] * n for p, n in links.items())
        assert support[i].n_best == sum(n for p, n in links.items() if held[p] == highest[p[0]])


def test_no_rows(spark, paths):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert ta.with_link_support(ta.align_tokens(nothing, *paths)).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {(r.n_a, r.n_links, r.groups, r.count_sum) for r in ta.with_link_support(ta.align_tokens(blank, *paths)).collect()} == {(0, 0, "", 0)}

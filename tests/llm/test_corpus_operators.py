"""The corpus operators against brute-force versions, on small invented rows with odd cases."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.llm import exact_dedup, hamming_search, html_text, language_id, mixture, ngram_join, packing, sharding, toxicity, warc

# Invented texts: copies, case variants, white space, an empty text and nulls. "size" and "kept" clash
# with result columns on purpose.
SCHEMA = "doc_id long, text string, source string, size string, kept string"
WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll lagoon".split()


def _rows():
    rng = random.Random(3)
    long = " ".join(rng.choice(WORDS) for _ in range(3000))
    texts = ["Amber Birch", "amber birch", "É amber", "é amber", "", None, "  ", long, long + " end", long]
    texts += [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    return [(i, t, [None, "b", "a"][i % 3], "x", None) for i, t in enumerate(texts)] + [(None, "no id", "a", "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing):
    lower = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t, *_ in _rows()}
    groups = {t: [i for i in lower if lower[i] == t] for t in lower.values()}
    got = {r.doc_id: r for r in exact_dedup.mark_copies(docs).collect()}
    for i, text in lower.items():
        keep = max(groups[text], key=lambda x: -1 if x is None else x)
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(groups[text]), i == keep)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i in got if got[i].kept)
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_shards_are_minimax_and_gapless(docs, nothing):
    sizes = [5, 1, 9, 2, 2, 7]
    best = min(
        max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1)
    )
    cuts = [*sharding.minimax_cuts(sizes, 3), len(sizes)]
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best
    rows = sharding.shard_texts(docs, shards=4).collect()
    assert len(rows) == len(_rows())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.shard for r in rows if r.doc_id in (7, 9)} == {next(r.shard for r in rows if r.doc_id == 7)}
    assert sharding.shard_texts(nothing).count() == 0


def test_large_groups_leave_no_shard_empty(spark):
    rng = random.Random(4)
    for large in ([], [3000], [3000, 900, 400]):
        sizes = [rng.randrange(1, 9) for _ in range(1200)] + large
        rng.shuffle(sizes)
        alone, cuts = sharding.place_groups(sizes, 40)
        assert sorted(sizes[i] for i in alone) == sorted(large)
        bounds = [*cuts, len(sizes)]
        loads = [sum(sizes[i] for i in range(a, b) if i not in alone) for a, b in zip(bounds, bounds[1:])]
        assert len(loads) + len(alone) == 40
        assert max(loads) - min(loads) <= 16
    # With the 7 apart, one of the other two shards would hold 9.
    assert sharding.place_groups([1, 7, 3, 5, 4], 3) == ([], [0, 2, 4])
    copies = spark.range(600).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'copy', CAST(id AS STRING)) AS text")
    rows = sharding.shard_texts(copies, shards=10).collect()
    assert {r.shard for r in rows} == set(range(10))
    assert len({r.shard for r in rows if r.doc_id % 3 == 0}) == 1


def test_mix_visits_every_block(spark):
    counts = [*range(1, 200), 751, 790, 1669, 10099]
    sizes = spark.createDataFrame([(n,) for n in counts], "blocks long")
    slots = sizes.select("blocks", F.explode(F.expr("sequence(0, blocks - 1)")).alias("at"))
    got = slots.groupBy("blocks").agg(F.count_distinct(mixture.block_index(F.col("at"), F.col("blocks"))).alias("n")).collect()
    assert {r.blocks: r.n for r in got} == {n: n for n in counts}


def test_each_source_has_its_own_order_of_blocks(spark):
    at, sources = spark.range(500), ["a", "b", None]
    orders = [tuple(r[0] for r in at.select(mixture.block_index(F.col("id"), F.lit(500), F.struct(F.lit(s).cast("string")))).collect()) for s in sources]
    assert len(set(orders)) == 3 and all(sorted(o) == list(range(500)) and o[-1] == 499 for o in orders)
    assert all(len({b - a for a, b in zip(o, o[1:])}) > 100 for o in orders)


def test_mix_does_not_depend_on_splits(spark, docs, monkeypatch):
    # Small blocks, so that many of them and several shards are drawn.
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixture, "SLOTS_PER_SHARD", 50)
    splits = [docs.coalesce(1), docs.repartition(7, "text"), docs.union(docs.limit(0)).orderBy(F.desc("doc_id"))]
    reports = [Counter(mixture.mix_report(d).collect()) for d in splits]
    assert reports[0] == reports[1] == reports[2]
    mixes = [Counter(mixture.mix_texts(d, shard_col="part").collect()) for d in splits[:2]]
    assert mixes[0] == mixes[1] and len({r.part for r in mixes[0]}) > 3


def test_mix_meets_its_targets(docs, nothing):
    rows = mixture.mix_report(docs).collect()
    source = {i: s for i, _, s, *_ in _rows()}
    assert all(r.taken <= 2 * r.size for r in rows)
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert sum(r.taken for r in own) == round(own[0].target)
        assert own[0].source_size == sum(r.size for r in own)
    words = mixture.mix_texts(docs).groupBy("doc_id").agg(F.sum(mixture.word_count(F.col("text"))).alias("n"))
    assert {r.doc_id: r.n for r in words.collect()} == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixture.mix_report(nothing).count() == 0


def test_packing_fits_and_rebuilds_documents(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = packing.pack(docs, path).collect()
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= -(-sum(r.length for r in rows) // packing.SEQUENCE_TOKENS) + 1
    assert next(r.length for r in rows if r.doc_id == 5) == 1
    assert packing.pack(nothing, path).count() == 0


def test_word_ids_equal_those_of_the_whole_text():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    # Made-up texts: marks after letters, apostrophes, a special token.
    texts = ["Été%%% dogs',. x's' won't!! a-- 12,3. --b ll'll.", "It's a TEST, really.  Σας x́\n12.5", "", "<|endoftext|> a\x1cb"]
    for text, ids in zip(texts, tokenizer(texts)):
        assert ids == b"".join(i.to_bytes(4, "little") for i in tokenizer._tokenizer.encode(text, add_special_tokens=False).ids)


def test_similar_texts_join(docs, nothing):
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t, *_ in _rows()}
    alike = lambda a, b: bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    rows = ngram_join.join_similar(docs).collect()
    assert {r.doc_id: r.links for r in rows} == {a: sum(alike(a, b) for b in sets if b != a) for a in sets}
    assert len({r.class_id for r in rows if r.doc_id in (7, 8, 9)}) == 1
    assert ngram_join.drop_similar(docs).count() == sum(r.kept for r in rows)
    assert ngram_join.join_similar(nothing).count() == 0


def test_nearest_codes(spark):
    rng = random.Random(1)
    codes = [(i, rng.getrandbits(64) - 2**63) for i in range(150)] + [(900 + i, 77) for i in range(15)] + [(999, None)]
    table = spark.createDataFrame(codes, "id long, code long")
    got = hamming_search.search(table, table.where("id % 50 = 0"), k=3).collect()
    for q, code in codes:
        if q % 50 == 0:
            best = sorted(((code ^ c) & (2**64 - 1)).bit_count() * 10000 + i for i, c in codes if c is not None)[:3]
            assert [r.distance * 10000 + r.neighbor_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == best


def test_vectors_are_never_searched_by_a_part(spark):
    code = lambda n: spark.range(1).select(hamming_search.sign_code(F.array_repeat(F.lit(1.0), n)).alias("code")).first().code
    assert (code(3), code(64), code(0)) == (7, -1, None)
    with pytest.raises(Exception, match="more than 64 values"):
        code(65)


def test_archives_store_payloads_once(spark, tmp_path):
    pages = [(1, "http://a.example/1", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, None, "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (3, "x y", None), (4, "http://b.example", "")]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None),
    }
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_article_text(spark):
    # An invented page with all the parts that an article is not.
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><div id='cookie-notice'>Cookies</div>"
        "<div class='story'><h2>Head</h2><p>One &amp; <b>two</b><br>three<p>four</div><div class='comments'><p>Nice</p></div>"
        "<form>Mail</form><aside>Side</aside><script>x='</p>'</script><footer>End</footer></body>"
    )
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "", "plain   text")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "Head\nOne & two three\nfour", 2: "", 3: "plain text"}


def test_article_text_stays_in_named_parts():
    # Invented pages; names and wrappers that only look like those of menus and forms.
    text = "<h2 id='related-work'>Work</h2><section id='social-impact'><p>Impact</p></section><p class='overflow-hidden' aria-hidden='false'>Shown</p>"
    rest = "<div class='related-posts'>More</div><p hidden>No</p><p style='display: none'>No</p><form>Mail</form>"
    for around in ("{}", "<article>{}</article>", "<form><div>{}</div></form>", "<form class='search'><main>{}</main></form>"):
        assert html_text.main_text(f"<body>{around.format(text + rest)}</body>", set()) == "Work\nImpact\nShown"


def test_odd_tags_lose_no_text_and_no_time():
    # Invented pages: quotes inside unquoted values, quoted tag ends, and a megabyte of unclosed tags.
    page = "<article><p data-x=it's>One</p><p title='a > b' class=\"c'd\">Two</p><p x = 'y'>Three</p></article>"
    assert html_text.main_text(page, set()) == "One\nTwo\nThree"
    assert html_text.main_text("<article><p>1 < 2 = true</p></article><script>a > b; if (a<b", set()) == "1 < 2 = true"
    start = time.process_time()
    assert html_text.main_text("<article><p>Text</p></article>" + "<a x " * 200_000, set()) == "Text"
    assert html_text.main_text("<article><p>Text</p></article>" + "<a x='y " * 100_000, set()) == "Text"
    assert time.process_time() - start < 2


def test_template_text_inside_articles_is_left_out(spark):
    # Invented pages of one host: all articles end with the same two lines, most have a box of three parts.
    box = "<div><h3>Box</h3><ul><li>Join us</li></ul></div>"
    page = "<html><body><article><h1>Title {0}</h1><p>Text {0}</p>{1}<section>Read on</section><section>Thanks</section></article></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i, box if i else "")) for i in range(10)]
    # Copies of one page have no slots.
    rows += [(20 + i, f"http://b.example/{i}", "<html><body><article><p>Same</p></article></body></html>") for i in range(6)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Title {i}\nText {i}" if i < 20 else "Same" for i, *_ in rows}


def test_near_copies_on_a_host_keep_their_text(spark):
    # Invented pages: one article whose copies differ in a line, and one whose copies differ in a paragraph.
    body = "<h2>Results</h2><p>{}</p>".format(" ".join(WORDS * 2))
    pages = [f"<article><p>Updated {i}</p>{body}</article>" for i in range(6)]
    pages += [f"<article><p>{' '.join(WORDS * 3)} {i}</p>{body}</article>" for i in range(6)]
    rows = [(i, f"http://{'ab'[i // 6]}.example/{i}", f"<html><body>{page}</body></html>") for i, page in enumerate(pages)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    shared = "\nResults\n" + " ".join(WORDS * 2)
    assert {r.page_id: r.text for r in got} == {
        i: (f"Updated {i}" if i < 6 else f"{' '.join(WORDS * 3)} {i - 6}") + shared for i in range(12)
    }


def test_template_classes_are_nested():
    # Page 0 holds tags 1 and 2. The class of 11 to 14 has three tokens in tag 1's slot, one in tag 2's.
    tokens, parents, vectors = [0, 1, 2, 11, 12, 13, 14, 21], [0, 0, 0, 1, 11, 1, 2, 1], [5, 5, 5, 6, 6, 6, 6, 7]
    assert html_text.nest(tokens, parents, vectors) == [1, 2, 11, 12, 13]


def test_toxic_words_are_found_in_disguise(spark):
    # Invented texts; "grumblewort" stands for an insult.
    rng = random.Random(5)
    rows = [(i, " ".join(rng.sample(WORDS, 8) + ["grumblewort"] * (i % 2))) for i in range(400)]
    rows += [(1001, "amber gr.umb.lewort delta"), (1002, "amber grumblew0rt"), (1003, "amber delta"), (1004, None), (1005, "")]
    # Spaced letters with a second word before it, in a run of over 80 characters, and a letter repeated 60 times.
    rows += [(1006, " ".join("ambergrumblewort")), (1007, " ".join("amberdeltagrovelagoonjettycedargrumblewort")), (1008, "gr" + "u" * 60 + "mblewort")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, labels).collect()}
    assert all(got[i] == i % 2 for i in range(400))
    assert [got[i] for i in range(1001, 1009)] == [1, 1, 0, 0, 0, 1, 1, 1]
    assert toxicity.drop_toxic(docs, labels).count() == 203


def test_sampled_labels_keep_their_shares(spark, monkeypatch):
    # Invented texts, a tenth of them toxic; "murkyfen" is in 40% of the toxic and 8% of the clean ones.
    monkeypatch.setattr(toxicity, "TRAIN_ROWS", 150)
    rng = random.Random(6)
    rows = []
    for i in range(2000):
        toxic = i % 10 == 0
        words = rng.sample(WORDS, 8) + ["grumblewort"] * toxic + ["murkyfen"] * (rng.random() < (0.4 if toxic else 0.08))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "_id long, _text string, _toxic long")
    rates = toxicity.fit(table.select("_id", "_text"), table.select("_id", "_toxic"), toxicity.character_model(table, "_text"))
    assert "grumblewort" in rates and "murkyfen" not in rates


def test_language_of_unseen_texts(spark):
    # Two invented languages with their own letters pairs.
    rng = random.Random(7)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(12))
    texts = [(make(["ka", "to", "mi"]), "x") if i % 2 else (make(["sch", "urg", "elb"]), "y") for i in range(300)]
    network = language_id.train([t for t, _ in texts[:200]], [name for _, name in texts[:200]])
    rows = [(i, t) for i, (t, _) in enumerate(texts[200:])] + [(900, None), (901, "12 !")]
    got = {r.doc_id: r for r in language_id.predict(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert sum(got[i].lang_pred == name for i, (_, name) in enumerate(texts[200:])) >= 98
    assert {got[900].lang_pred, got[901].lang_pred} == {"und"}

"""The corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import chunks, decontamination, html, language_model, mixing, passages, quality, search, sharding, simhash, toxicity
from marquee.llm.common import materialise
from marquee.llm.trees import boost
from marquee.llm.words import word_hashes

DOCUMENTS = "doc_id bigint, text string, lang string, source string, row_key string, score double"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random words, copies, shared passages, nulls, empty and very long texts, repeated rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "x,y", "Z.", "the"]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passage, found = text(45), []
    for i in range(60):
        body = text(rng.choice([3, 30, 120]))
        found.append((i, f"{body} {passage}\t{text(5)}" if i % 6 == 0 else body))
    found += [(60, found[1][1]), (61, None), (62, ""), (63, " \n\t "), (64, "same " * 80), (65, text(30_000)), (66, "One two"), (67, "ONE TWO")]
    found += [found[6], found[6], (None, found[2][1])]
    return [(i, t, "en", None if i is None or i % 7 == 0 else f"s{i % 4}", "clash", 0.5) for i, t in found]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return materialise(spark.createDataFrame(rows, DOCUMENTS).repartition(4), "test-documents")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_repeated_passages_match_brute_force(documents, rows, empty):
    length = 35
    seen = Counter(tuple(w[i:i + length]) for w in (_words(r[1]) for r in rows) for i in range(len(w) - length + 1))
    want = []
    for r in rows:
        w = _words(r[1])
        keep = [True] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                keep[i:i + length] = [False] * length
        want.append((r[0], len(w), keep.count(False), b" ".join(x for x, k in zip(w, keep, strict=True) if k).decode()))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in passages.remove_repeats(documents, length).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[2] for r in want) and passages.remove_repeats(empty).count() == 0


def test_language_model_counts_match_and_classes_help(documents, rows, empty):
    def learns(i):
        return i is not None and zlib.crc32(str(i).encode()) % 10 != 0

    counts = Counter(t for r in rows if learns(r[0]) for t in [*_words((r[1] or "")), None] for t in [t and t.lower()])
    total, distinct = sum(counts.values()), len(counts)
    got = language_model.score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 10 != 0, frequent_words=50, classes=8).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        tokens = [*(w.lower() for w in _words(texts[r.doc_id])), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_rarer_words_find_their_own_classes(spark):
    rng = random.Random(8)
    # Made-up words of two kinds that take turns; both have the same endings, and the six most frequent are a third of the text.
    shares = [1 / n for n in range(1, 101)]
    texts = [(i, " ".join(f"{'ab'[k % 2]}{n:02d}" for k, n in enumerate(rng.choices(range(100), shares, k=60)))) for i in range(300)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = language_model.score_texts(frame, F.col("doc_id") % 5 != 0, frequent_words=6, classes=6).where("doc_id % 5 = 0").collect()
    gain = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert 0.25 < gain < 0.4


def test_exchange_clustering_finds_alternating_classes():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:], pairs[4:, :4] = 10, 10
    of = language_model.exchange_clustering(pairs, 2)
    assert len(set(of[:4])) == len(set(of[4:])) == 1 and of[0] != of[7]


def test_fingerprints_and_groups_match_brute_force(documents, rows, empty):
    def bits(text):
        w = _words((text or ""))
        w = [x.lower() for x in w]
        shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(r[0], bits(r[1])) for r in rows]
    got = simhash.near_duplicates(documents, 3, 2).collect()
    assert sorted(((r.doc_id, r.bits % (1 << 64)) for r in got), key=repr) == sorted(prints, key=repr)
    group = {b: b for _, b in prints}
    for _ in group:
        group = {b: min(group[c] for c in group if (b ^ c).bit_count() <= 2) for b in group}
    least = {}
    for i, b in prints:
        if i is not None:
            least[group[b]] = min(i, least.get(group[b], i))
    assert all(r.component_id == least[group[r.bits % (1 << 64)]] for r in got)
    assert simhash.near_duplicates(empty).count() == 0


def test_links_find_every_pair_within_distance(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)} | {0, 1, 3, 1 << 63}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = simhash.links(spark.createDataFrame([(v,) for v in signed], "bits bigint"), 2)
    want = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {frozenset((r.a, r.b)) for r in got.collect()} == want
    wider = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 5}
    assert {frozenset((r.a, r.b)) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "bits bigint"), 5).collect()} == wider
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40)], "a bigint, b bigint")
    assert {r.node: r.root for r in simhash.components(chain).collect()} == {**{i: 0 for i in range(1, 21)}, 50: 40}


def test_keys_of_stored_fingerprints_are_never_broadcast(spark, tmp_path, capsys):
    # Made-up fingerprints: a small file, but each of its rows has more than a hundred keys.
    spark.range(1000).select(F.xxhash64("id").alias("bits")).write.parquet(str(tmp_path / "prints"))
    simhash.links(spark.read.parquet(str(tmp_path / "prints")), 2).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_grouping_near_duplicates_never_broadcasts(spark, monkeypatch):
    plans, write = [], simhash.materialise

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(simhash, "materialise", noted)
    # Made-up texts and links.
    groups = simhash.near_duplicates(spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "d e f")], "doc_id bigint, text string"))
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert {r.doc_id: r.component_id for r in groups.collect()} == {1: 1, 2: 1, 3: 3}
    simhash.components(spark.createDataFrame([(1, 2), (2, 3)], "a bigint, b bigint"))
    assert sum("SortMergeJoin" in p for p in plans) >= 4 and not any("Broadcast" in p for p in plans)


def test_leaks_match_brute_force(spark, documents, rows, empty):
    items = [(1, " ".join((rows[0][1] or "").split()[-30:]).upper()), (2, "one, TWO"), (2, "w1"), (3, None), (4, "..."), (None, rows[4][1])]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for i, text in items:
        w = words(text)
        n = min(10, len(w))
        for at in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[at:at + n]), set()).add(i)
    want = []
    for r in rows:
        w, hit, ids = words(r[1]), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if (found := windows.get(tuple(w[at:at + n]))) is not None:
                    hit |= set(range(at, at + n))
                    ids |= found
        want.append((r[0], len(w), len(hit), sorted(str(i) for i in ids if i is not None)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_leaks(documents, benchmark).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(r[2] for r in want)
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(documents, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=24)]) for i in range(200)]
    vectors += [(200 + i, vectors[i][1]) for i in range(50)] + [(300, None), (301, [math.nan] * 24), (302, [None] * 24), (303, [math.inf] * 24)]
    sound = vectors[:250]
    whole = np.floor(256 * np.array([v for _, v in sound])).astype(int)
    want = set()
    for q in range(0, 250, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(250), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    assert set(map(tuple, search.nearest(frame, F.col("vec_id") % 50 == 0, block=64).collect())) == want
    assert search.nearest(frame.limit(1), F.lit(True)).count() == 0
    # Many copies of one row take a single place among the best.
    repeated = frame.union(spark.createDataFrame([sound[1]] * 20, frame.schema))
    assert set(map(tuple, search.nearest(repeated, F.col("vec_id") % 50 == 0, block=64).collect())) == want


def test_shards_are_gapless_and_growth_moves_rows_to_the_new_shard_only(spark):
    records = spark.range(4000).withColumnRenamed("id", "k").union(spark.sql("select 7L union all select null union all select null"))
    placed = sharding.shard_records(records, "k", [1.0, 1.0, 2.0]).withColumn("grown", sharding.rendezvous("k", [1.0, 1.0, 2.0, 1.0])).collect()
    for s, size in enumerate((1000, 1000, 2000)):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots))) and abs(len(slots) - size) < 150
    assert all(r.grown in (r.shard, 3) for r in placed) and 650 < sum(r.grown == 3 for r in placed) < 950


def test_mix_meets_its_targets(documents, rows, empty):
    mix = mixing.mix_sources(documents).collect()
    by_source = {s: [r for r in mix if r.source == s] for s in {r.source for r in mix}}
    total = sum(r.size for r in mix)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 2 * r.size for r in own)
    assert math.isclose(sum(own[0].target for own in by_source.values()), 1.5 * total)
    assert all(0 <= p <= 1 for r in mix for p in r.positions) and mixing.mix_sources(empty).count() == 0
    used = mixing.arrange(documents, mixing.mix_sources(documents))
    assert used.columns == documents.columns and used.count() == sum(len(r.positions) for r in mix)


def test_article_text_without_its_surroundings(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><nav><a>Home</a></nav><div class='ad'>Buy now, only today and "
            "never again in this life</div><article><h1>A &amp; B</h1><p>One\n  two<br>three<script>var t='</p>'</script><p>Four.</article>"
            "<div id='comments'><p>What a fine article this is, thank you so much for writing it down</div><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<", "x"), (5, page + "</div>" * 5000, "x")], "id int, html string, text string")
    got = {r.id: r.text for r in html.extract_text(pages).collect()}
    assert got == {1: "A & B\nOne two three\nFour.", 2: "", 3: "", 4: "", 5: "A & B\nOne two three\nFour."}


def test_long_surroundings_are_dropped_and_short_paragraphs_kept(spark):
    # Made-up pages: long blocks beside the text, with and without an article tag, and a page of short paragraphs alone.
    long = "The quick brown fox has jumped over the lazy dog again and all who saw it went home to tell their children about it before supper was on the table"
    beside = "".join(f"<div class='{c}'><p>{long}</p></div>" for c in ("ad", "comments", "notice", "sidebar")) + f"<form>{long}</form><footer>{long}</footer>"
    short = ["Repairs", "First things first", "Unplug it.", "Really do.", "Tools", "A screwdriver is enough for most of them.", "Glue helps.", "Done"]
    plain = "".join(f"<h2>{t}</h2>" if i in (0, 1, 4) else f"<p>{t}</p>" for i, t in enumerate(short))
    menu = "<div><a href='/'>Start</a></div><div><a href='/b'>Shop</a></div>"
    pages = [(1, f"{beside}<article>{plain}</article>{beside}"), (2, f"{menu}{beside}{plain}{beside}"), (3, plain), (4, f"{menu}{plain}{menu}"), (5, f"{menu}<p>{long}</p>{plain}"),
             (6, f"<p>{long}</p>")]
    got = {r.id: r.text.split("\n") for r in html.extract_text(spark.createDataFrame(pages, "id int, html string")).collect()}
    assert got == {1: short, 2: short, 3: short, 4: short, 5: [long, *short], 6: [long]}


def test_wrappers_named_after_the_layout_keep_their_article():
    # Made-up pages whose article lies in an element with a misleading name, and one with comments named in one word.
    tree = html.train_tree(html.LABELLED_PAGES)

    def kept(page):
        texts, rows = html.page_blocks(page)
        return [t for t, k in zip(texts, tree.predict(rows), strict=True) if k > 0]

    article = "<h1>Tea</h1><p>Boil the water first and let it stand for a minute or two.</p><p>Then pour.</p>"
    want = ["Tea", "Boil the water first and let it stand for a minute or two.", "Then pour."]
    beside = "<div class='sidebar'><article><p>Ten cups that every kitchen needs this year</p></article></div><footer>All rights reserved by us</footer>"
    for name in ("no-sidebar", "no-comments", "post-header", "with-banner", "has-sidebar", "long-form", "sidebar", "widget"):
        assert kept(f"<div class='{name}'><article>{article}</article></div>{beside}") == want, name
        assert kept(f"<article><div class='long-form'>{article}</div></article>{beside}") == want
    assert kept(f"<form id='page-form'><nav><a>Home</a></nav><main>{article}</main></form>") == want
    assert kept(f"<div class='widget'>{article}</div>") == want
    assert kept(f"<article><header class='entry-header'><h1>Tea</h1></header>{article.split('</h1>')[1]}"
                "<div class='readerComments'><p>What a fine way to make it, I will try this at home</p></div></article>") == want
    assert kept("<article><p>The word <ruby>tea<rp>(</rp><rt>cha</rt><rp>)</rp></ruby> is <x-term>old</x-term>.</p></article>") == ["The word tea(cha) is old."]


def test_names_on_paragraphs_and_headings_mark_them_as_beside():
    page = ("<article><h1 class='header'>Tea</h1><p class='ad'>Buy two cups today</p><p>Boil the water.</p><h2 id='related'>More to read</h2>"
            "<p>Wait.</p><p class='notice'>We keep small files<br>on your device</p>Pour.</article>")
    texts, rows = html.page_blocks(page)
    kept = html.train_tree(html.LABELLED_PAGES).predict(rows) > 0
    assert [t for t, k in zip(texts, kept, strict=True) if k] == ["Tea", "Boil the water.", "Wait.", "Pour."]


def test_quality_and_toxicity_learn_from_labels_and_score_everything(spark):
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("ba", "du", "ki", "lo", "me") for b in ("ran", "tis", "vo", "zel")]
    made_up = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(20, 60))
        junk, rude = i % 5 == 0, i % 3 == 0
        if rude:
            words.insert(rng.randrange(20), rng.choice(["grobble", "snark"]))
        made_up.append((i, " ".join(w + "###" if junk else w for w in words), int(not junk), int(rude)))
    frame = spark.createDataFrame([*made_up, (900, None, None, None), (901, "", None, None)], "doc_id bigint, text string, quality int, toxic int")
    labels = frame.select("doc_id", "quality", "toxic")
    learns = F.col("doc_id") % 4 != 0
    for scores, label in ((quality.score_quality(frame.drop("quality", "toxic"), labels, learns), 2),
                          (toxicity.score_toxicity(frame.drop("quality", "toxic"), labels, learns), 3)):
        got = {r.doc_id: r.score for r in scores.collect()}
        assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
        held = [r for r in made_up if r[0] % 4 == 0]
        assert sum((got[r[0]] >= 0.5) == r[label] for r in held) >= 0.97 * len(held)
    nothing = labels.where("false")
    assert {r.score for r in quality.score_quality(frame, nothing, learns).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(frame, nothing, learns).collect()} == {0.0}


def test_every_telling_term_counts_however_many_there_are(spark):
    # Made-up insults, 200 of them, each in nine texts.
    letters = "abcdefghijklmnopqrst"
    texts = [(i, f"plain words {letters[i % 20]}{letters[i // 20 % 10]}zzzzz" if i < 1800 else "plain words") for i in range(5400)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = frame.select("doc_id", (F.col("doc_id") < 1800).cast("int").alias("toxic"))
    scores = toxicity.score_toxicity(frame, labels, F.col("doc_id") >= 200).where("doc_id < 200").collect()
    assert len(scores) == 200 and all(r.score > 0.7 for r in scores)


def test_block_index_finds_what_a_full_scan_finds():
    rng = np.random.default_rng(4)
    dense = rng.random((500, 12)) * (rng.random((500, 12)) < 0.3)
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.BlockIndex([{i: w for i, w in enumerate(row) if w} for row in dense], 12, block=32)
    for row in dense[:40]:
        ids, cosines = index.nearest({i: w for i, w in enumerate(row) if w}, 7)
        assert np.allclose(cosines, np.sort(dense @ row)[::-1][:7]) and np.allclose(dense[ids] @ row, cosines)


def test_trees_learn_a_threshold():
    rows = np.random.default_rng(6).random((500, 3))
    model = boost(rows, (rows[:, 1] > 0.6).astype(float))
    assert ((model.probability(rows) > 0.5) == (rows[:, 1] > 0.6)).mean() > 0.99


def test_chunks_ask_only_ranges_that_hold_keys(spark):
    # Made-up documents of two words each, and far more ranges than words.
    rows = [(i, f"left{i} right{i % 7}") for i in range(40)] + [(40, None), (41, "")]
    asked = {}
    for n in (20, 42):
        documents = spark.createDataFrame(rows[:n], "row_key bigint, text string")
        stored = chunks.Chunks(documents, chunk_bytes=64)
        stored.parts = 1000
        questions = stored.ask(lambda chunk, _: (lambda keys: (keys, np.ones(len(keys), bool)))(
            np.unique(word_hashes([(t or "").encode() for t in chunk["text"].to_pylist()])[0]).astype(np.uint64)))
        found = questions.select("chunk", "part", F.length("keys").alias("n")).collect()
        assert {r.chunk for r in found} == {r.chunk for r in stored.rows.select("chunk").distinct().collect()}
        asked[n] = len(found)
        assert len(found) <= 3 * n
    assert asked[42] > asked[20]

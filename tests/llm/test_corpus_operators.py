"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import base64
import gc
import hashlib
import os
import random
import re
import weakref

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from featurelab.llm import bpe, chat, common, components, html_text, pivots, quality, simhash, toxicity, url_rules, warc, winnowing

DOCS = "doc_id bigint, text string, lang string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _text(rng, n, words=200):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    base = [_text(rng, n) for n in (5, 9, 10, 40, 300, 3000)]
    near = base[4].split()
    near[150] = "Changed"
    texts = [*base, base[4], " ".join(near), None, "", "  \n", "É one", base[3][:40] + ". " + base[3], base[2].upper()]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base[3], None), (None, None, None)]


def _hits(rows, items):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words = lambda t: word.findall((t or "").translate(ASCII_LOWER))
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item)
    for doc, text, _ in rows:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        yield doc, len(w), len(hit), sorted(str(i) for i in found if i is not None)


def test_benchmark_passages_match_brute_force(spark, docs):
    items = [(1, " ".join(docs[4][1].split()[100:125])), (2, "w1"), (2, "w1"), (3, None), (None, docs[1][1]), (4, docs[2][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = spark.createDataFrame(docs, DOCS)
    got = winnowing.contamination(table, benchmark).select("doc_id", "n_words", "n_hit", "hit_items").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _hits(docs, items)))
    assert winnowing.contamination(table, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert winnowing.contamination(table.limit(0), benchmark).count() == 0


def _simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, docs):
    table = spark.createDataFrame(docs, DOCS)
    rows = simhash.near_duplicates(table).collect()
    assert sorted(r.simhash % 2**64 for r in rows) == sorted(_simhash(t) for _, t, _ in docs)
    group = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert group[4] == group[6] == 4 and group[8] == group[9] == group[10] == 8
    kept = simhash.one_of_each_group(table).collect()
    assert len(kept) == len({r.cluster for r in rows}) and {4, 8} <= {r.doc_id for r in kept}
    assert simhash.one_of_each_group(table.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_ball_hashing_finds_every_link(spark, radius):
    rng = random.Random(radius)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for center in list(prints)[:20]:
        for _ in range(12):
            flips = rng.sample(range(64) if rng.random() < 0.5 else range(16), rng.randint(1, 4))
            prints.add(center ^ sum(1 << b for b in flips))
    signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64)
    root = {int(p): int(p) for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in signed:
        for b in signed[np.bitwise_count((signed ^ a).view(np.uint64)) <= radius]:
            low, high = sorted((find(int(a)), find(int(b))))
            root[high] = low
    table = spark.createDataFrame([(int(p),) for p in signed], "simhash bigint")
    links = simhash.similar_fingerprints(table, radius)
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert {int(p): got.get(int(p), int(p)) for p in signed} == {int(p): find(int(p)) for p in signed}


def test_chats_read_back_exactly(spark):
    odd = ["", "</s>", "[INST] a [/INST]", "[\\INST]<\\\\/s>", "[", "<", "[INST", "x\\", "é\n</s></s>", "$1 \\$2"]
    turns = [(c, t, r, x) for c in range(5) for t, (r, x) in enumerate(zip(["user", "assistant"] * 5, odd[c:] + odd[:c]))]
    turns += [(5, None, None, None), (5, 1, "a[/INST]", "x"), (None, 0, "assistant", "y")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = chat.format_conversations(table).select(
        "conv_id",
        chat.parse_conversation(F.col("formatted")).alias("turns"),
        chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.concat_ws(
            "", F.transform("loss_spans", lambda x: chat.unescape(F.substring("formatted", x["start"] + 1, x["length"])))
        ).alias("masked"),
    )
    for r in rows.collect():
        assert r.masked == r.trained
        source = sorted(((t if t is not None else -1, x or "", y or "") for c, t, x, y in turns if c == r.conv_id))
        assert [tuple(t) for t in r.turns] == [t[1:] for t in source]
        assert r.trained == "".join(t[2] for t in source if t[1] == "assistant")


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/xy", "allow"), ("b.org", None, "block")]
    urls = {
        "http://A.b.org/xz?q": ("a.b.org", "/xz", "b.org/x", "block"), "s://b.org/xyz#f": ("b.org", "/xyz", "b.org/xy", "allow"),
        "http://ab.org/x": ("ab.org", "/x", "org/", "allow"), "http://b.org": ("b.org", "", None, "allow"),
        "b.org/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in [*urls, "b.org/x"]], "url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = url_rules.apply_url_rules(pages, table).collect()
    assert len(rows) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in rows)
    assert {r.verdict for r in url_rules.apply_url_rules(pages, table.limit(0), "block").collect()} == {"block"}


def test_archives_hold_every_record(spark, scratch):
    payloads = [b"", b"a", b"a", None, b"b\r\n\r\nWARC/1.1\r\n" * 50, os.urandom(3000), b"a"]
    rows = [(i, f"http://x/{i}\n%", p) for i, p in enumerate(payloads)] + [(None, None, b"a"), (5, "u", payloads[5])]
    records = spark.createDataFrame(rows, "record_id bigint, target_uri string, payload binary").na.fill({"record_id": -1})
    records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    manifests = []
    for name in ("one", "two"):
        folder = os.path.join(scratch, name)
        shuffled = warc.with_revisits(records.orderBy(F.rand()))
        manifests.append(sorted(map(tuple, warc.write_warc(shuffled, folder, roll_bytes=500, partitions=2).collect())))
    assert manifests[0] == manifests[1] and len(manifests[0]) > 2
    for file, _, _ in manifests[0]:
        first, second = (open(os.path.join(scratch, name, file), "rb").read() for name in ("one", "two"))
        assert first == second
    found = {int(r.record_id): r for r in warc.read_warc(spark, os.path.join(scratch, "one")).collect()}
    assert len(found) == 8 and found[5].target_uri in ("u", "http://x/5\n%")
    for i, _, p in rows[:7]:
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(p or b"").digest()).decode()
        assert found[i].payload_bytes == len(p or b"")
        assert (found[i].record_type, found[i].refers_to) == (
            ("revisit", "6") if i in (1, 2) else ("revisit", "3") if i == 0 else ("response", None)
        )


def test_tokens_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library = bpe.BytePairCodec(path), Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "<|endoftext|>", "12", "²", "!", "\x1c", "\u2003", "日本", "😀", "ab" * 9]
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500))]
    texts += ["a" * 20_000, "".join(rng.choices("aeinrst", k=30_000)), " " * 9000 + "x", "a b" * 50_000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False) == text
    assert codec.encode(None) == b"" and codec.decode(None) == ""


def test_a_used_codec_is_freed_at_once():
    codec = bpe.BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec.encode("some words to remember")
    codec_left, gc_was_on = weakref.ref(codec), gc.isenabled()
    gc.disable()
    try:
        del codec
        assert codec_left() is None
    finally:
        if gc_was_on:
            gc.enable()


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) + rng.normal(size=(8, 16))[rng.integers(8, size=3000)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(100, None), (200, [0.0] * 16), (300, [1.0, None] * 8), (400, [float("nan")] * 16), (None, rows[1][1]), rows[500]]
    skip = {100, 200, 300, 400}
    table = spark.createDataFrame([r for r in rows if r[0] not in skip] + bad, "vec_id bigint, embedding array<double>")
    got = pivots.nearest_neighbours(table, F.col("vec_id") % 100 == 0, block_rows=1000).collect()
    ids = np.array([i for i, _ in rows if i not in skip])
    hits = total = 0
    for query in range(0, 3000, 100):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        if query in skip:
            assert not mine
            continue
        distance = np.sqrt(((vectors[ids] - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, distance))] if i != query][:10]
        hits += len(set(best) & {i for _, i, _ in mine})
        total += 10
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert all(s == np.sqrt(((vectors[i] - vectors[query]) ** 2).sum()) for _, i, s in mine)
    assert hits >= 0.9 * total
    few = pivots.nearest_neighbours(table.where("vec_id in (0, 7, 9)"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {7, 9}
    assert pivots.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_beside_many_copies_of_one_vector(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32))
    copied = 0.3 * vectors[0]
    vectors[rng.permutation(3000)[:1000]] = copied
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = {}
    for r in pivots.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    copies = (vectors == copied).all(axis=1)
    hits = []
    for query in range(0, 3000, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        if copies[query]:
            assert got[query] == set(best)
        else:
            hits.append(len(got[query] & set(best)) / 10)
    assert np.mean(hits) >= 0.9


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        words = [f"{rng.choice('bdkl')}{rng.choice('aeiou')}{rng.choice('mnrst')}{rng.choice('aeiou')}" for _ in range(60)]
        toxic, low = i % 5 == 0, i % 3 == 0
        if toxic:  # invented insults
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(["grobnix", "schwurzel", "pfluxot"])
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if low else text, "en"))
        labels.append((i, int(not low), int(toxic)))
    table = spark.createDataFrame([*rows, (9000, None, None), (9001, "", None), (None, "x", None)], DOCS)
    known = spark.createDataFrame([*labels, (5, None, None)], "doc_id bigint, quality int, toxic int")
    usable = F.col("doc_id") % 4 != 0
    for score, column in ((toxicity.score_toxicity, 2), (quality.score_quality, 1)):
        got = {r.doc_id: r for r in score(table, known, usable).collect()}
        assert len(got) == 903 and all(0 <= r.score <= 1 for r in got.values())
        right = [got[row[0]].predicted == row[column] for row in labels if row[0] % 4 == 0]
        assert sum(right) >= 0.95 * len(right)
        assert score(table, known.limit(0), usable).count() == 903
    assert toxicity.score_toxicity(table, known, usable).where("doc_id >= 9000").agg(F.sum("predicted")).first()[0] == 0


def test_training_texts_are_found_among_missing_and_long_ones(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):
        words = [f"{rng.choice('bdkl')}{rng.choice('aeiou')}{rng.choice('mnrst')}{rng.choice('aeiou')}" for _ in range(60)]
        if i % 4 == 0:  # invented insults
            for place in range(5, 60, 10):
                words[place] = rng.choice(["grobnix", "schwurzel", "pfluxot"])
        rows.append((i, " ".join(words), "en"))
    table = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 == 0)) for i in range(2000)], "doc_id bigint, quality int, toxic int")
    everything = F.lit(True)
    sample = common.labelled_sample(table, known, "toxic", everything, (40, 30), 1000)
    assert [sum(label == value for _, label in sample) for value in (0, 1)] == [40, 30]
    # All texts are longer than usual.
    for score, column in ((toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")):
        got = score(table, known, everything, max_chars=50).join(known, "doc_id")
        assert got.where(F.col("predicted") != F.col(column)).count() == 0
        with pytest.warns(UserWarning, match="every document passes"):
            score(table.where("doc_id % 4 > 0"), known, everything)


def test_main_text_of_a_page_with_all_other_parts():
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body><header class="site-header"><h1>Daily</h1></header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div id="cookie-banner">We use cookies.</div><div class="wrap">
    <div class="sidebar"><p>Read this other long story today.</p></div><article><h1>T &amp; U</h1><p><b>First
    para<br>of text.<p>Second <a href=x>link</a> here.<script>var a="</p>"</script><aside class="advert">Buy now.</aside>
    <form><label>Mail</label><input><button>Go</button></form><section class="comments"><p>I disagree.</p></section>
    </article></div><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "T & U\nFirst para of text.\nSecond link here."
    assert [html_text.main_text(x) for x in (None, "", "<div><", "</p></b>")] == [""] * 4


def test_main_text_keeps_formulas_and_pages_without_head_end():
    article = "<article><h1>T</h1><p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    head = "<head><meta charset=utf-8><bgsound src=a><title>Name</title><noscript><img src=a><p>No script</p></noscript><style>p{}</style>"
    for start in ("", head, "<html>" + head, "<head>" + head, head + "</head><body>", head + "<body>"):
        assert html_text.main_text(start + article) == "T\nHere x=2 holds."
    assert [t for _, _, t in html_text.read_page("<head><title>Name</title>\nPlain text").texts] == ["\nPlain text"]

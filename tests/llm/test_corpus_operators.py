"""The corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repcube.llm import exact_dedup, html_text, language_id, mixing, packing, quality, repeats, simhash, topk, toxicity
from repcube.llm.recurrent import AttentiveGru

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component long, number int"
WORDS = "the river runs past old stone mills where green reeds bend under slow autumn rain".split()


def made_up_texts() -> list:
    """Invented texts: copies, near copies, shared passages, and empty, null, very long and odd ones."""
    draw = random.Random(7)
    line = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))
    passage, base = line(20), line(120)
    texts = [line(draw.randrange(1, 60)) for _ in range(20)] + [base] * 6 + [base.upper(), base + " tail"]
    texts += [line(5) + " " + passage + " " + line(5) for _ in range(6)]
    return texts + [None, "", "", " \n\t ", "a", "a b", "É é   x", "x" * 5000, "ab " * 3000, "!!! ???", "Σας <|endoftext|> it's"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3 + 1, t, ["en", None][k % 7 == 0], [None, "a", "b", "é"][k % 4], None, k, 0) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_groups(docs, texts, empty):
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[lower(t)].append(k)
    want = {(k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert {tuple(r) for r in exact_dedup.exact_groups(docs).collect()} == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_groups(empty).count() == 0


def test_directory_splits_only_overfull_buckets(spark):
    # Made-up keys: five begin with the bits 000, five with 001, one with 110.
    keys = [(lead << 61) + n for lead, held in ((0, 5), (1, 5), (6, 1)) for n in range(held)]
    table = spark.createDataFrame([(k - (1 << 64) if k >> 63 else k,) for k in keys], "key long")
    bits, slots = exact_dedup.directory(table, 6)
    buckets = {r["slot"] >> (bits - 3): r["bucket"] >> (bits - 3) for r in slots.collect()}
    assert buckets == {0: 0, 1: 1, 6: 4}
    assert exact_dedup.directory(table.limit(0), 6)[1].count() == 0


def test_directory_doubles_while_a_slot_is_overfull(spark):
    table = spark.createDataFrame([(n << 52,) for n in range(8)], "key long")
    bits, slots = exact_dedup.directory(table, 2)
    assert bits == 11 and slots.groupBy("bucket").count().count() == 4


@pytest.mark.parametrize("most_copies", [1, 3, 10**9])
def test_colliding_keys_are_told_apart_by_their_bytes(docs, texts, most_copies):
    crowded = exact_dedup.keyed(docs).withColumn("key", F.shiftleft(F.length("body").cast("long") % 4, 61))
    index = exact_dedup.build_index(crowded, capacity=1, most_copies=most_copies)
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[lower(t)].append(k)
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in index.collect()} == {(k, max(g), len(g)) for g in groups.values() for k in g}
    assert index.select("bucket", "key").distinct().count() == index.select("bucket").distinct().count() == 4


def test_simhash_groups(docs, texts, empty):
    def bits(text):
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", lower(text).encode()) if w]
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: bits(t) for k, t in texts.items()}
    group = {k: k for k in prints}
    for _ in prints:
        group = {k: min(group[o] for o in prints if (prints[k] ^ prints[o]).bit_count() <= 3) for k in prints}
    assert {tuple(r) for r in simhash.simhash_groups(docs).collect()} == {(k, f"{prints[k]:016x}", group[k]) for k in prints}
    assert simhash.drop_near_copies(docs).count() == len(set(group.values()))
    assert simhash.simhash_groups(empty).count() == 0


def test_remaining_bytes(docs, texts, empty):
    seen, want = set(), {}
    for k in sorted(texts):
        body = texts[k].encode()
        own = [body[p : p + 50] for p in range(len(body) - 49)]
        gone = {q for p, s in enumerate(own) if s in seen for q in range(p, p + 50)}
        seen |= set(own)
        kept = bytes(b for q, b in enumerate(body) if q not in gone)
        want[k] = (kept, len(body), len(gone), sum(q - 1 not in gone for q in gone))
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and any(w[2] for w in want.values())
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_keep_rows_without_id(spark):
    text = " ".join(WORDS)
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    got = [(r["doc_id"], bytes(r["kept"]).decode(), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in repeats.remove_repeats(docs).collect()]
    n = len(text)
    assert sorted(got, key=str) == sorted([(None, text, n, 0, 0)] * 2 + [(None, "", 0, 0, 0), (1, text, n, 0, 0), (2, "", n, n, 1)], key=str)


def test_common_passages_load_no_single_group():
    passage, groups, keys, spans, holder = " ".join(WORDS).encode(), 64, defaultdict(int), defaultdict(int), {}
    for first in range(0, 2000, 20):
        block = repeats.Block(np.arange(first, first + 20), [passage] * 20)
        for to, _, _, _, own, _ in repeats.key_rows(block, groups):
            keys[to] += len(own) // 2
        for to, rows in repeats.stretch_rows(block, repeats.codes(block.keys, groups), holder, groups).items():
            spans[to] += len(rows)
    assert max(keys.values()) < 0.1 * sum(keys.values()) and max(spans.values()) < 0.1 * sum(spans.values())


def test_packing(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, got, filled = Tokenizer.from_file(path), defaultdict(dict), defaultdict(list)
    rows = packing.pack(docs, path, capacity=256, with_ids=True).collect()
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(bytes(r["ids"])) and r["length"] * 4 == len(r["ids"]) and r["start"] == r["piece"] * 256
        got[r["doc_id"]][r["piece"]] = bytes(r["ids"])
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, t in texts.items():
        ids = np.array(tokenizer.encode(t, add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert b"".join(got[k][p] for p in range(len(got[k]))) == ids
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(filled) <= sum(r["length"] for r in rows) / 256 * 1.1 + 1
    assert packing.pack(empty, path).count() == 0


def test_words_are_encoded_as_the_tokenizer_does():
    """Made-up words of odd characters, in more than one generation of the word memory."""
    encoder = packing.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    draw = random.Random(1)
    some = ["".join(draw.choice("aB'sStTreVmlLdD 09_-.,!<|>\t\n\r\x0b\x1c\x7f\x85\xa0\xad\xb2éΣσßİ") for _ in range(draw.randrange(1, 30))) for _ in range(4000)]
    some += ["<|endoftext|>", "it's IT'S we'LL"] + some[:300]
    for at in range(0, len(some), 100):
        if at % 1000 == 0:
            encoder.before, encoder.known = encoder.known, {}
        for text, ids in zip(some[at : at + 100], encoder.encode(some[at : at + 100])):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_mix(docs, texts, empty):
    rows = mixing.mix_report(docs).collect()
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for k, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    assert all(r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6 for r in rows)
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(sum(size.values()))
    assert rows and sorted(rows) == sorted(mixing.mix_report(docs).collect())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["taken"] // r["size"] for r in rows if r["size"]) + mixed.where(F.col("doc_id").isin([k for k, n in size.items() if not n])).count()
    assert mixing.mix_report(empty).count() == 0


def test_top_products(spark):
    draw = np.random.default_rng(3)
    rows = [(k, [float(x) for x in draw.normal(size=8)]) for k in range(300)] + [(k, [0.5] * 8) for k in range(300, 340)]
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, [1.0]), (420, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    data = {k: np.floor(64 * np.pad(np.array(v, float), (0, 8 - len(v)))).astype(int) for k, v in rows + odd[4:]}
    want = set()
    for q in [k for k in data if k % 20 == 0]:
        best = sorted((-int(data[q] @ v), k) for k, v in data.items() if k != q)[:5]
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert {tuple(r) for r in topk.top_products(vectors, F.col("vec_id") % 20 == 0, k=5).collect()} == want
    assert topk.top_products(vectors.limit(0), F.lit(True), k=5).count() == 0


def test_long_vectors_rule_out_blocks_of_short_ones(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    met, cells = [], topk.open_cells
    monkeypatch.setattr(topk, "open_cells", lambda q, c: (found := cells(q, c), met.append((found.count(), q.count() * c.count())))[0])
    draw = np.random.default_rng(5)
    data = {k: np.floor(64 * (v := draw.normal(size=6) * 0.8 ** (k // 8))).astype(int) for k in range(400)}
    vectors = spark.createDataFrame([(k, (v / 64).tolist()) for k, v in data.items()], "vec_id long, embedding array<double>").repartition(3)
    want = set()
    for q in range(0, 100, 5):
        best = sorted((-int(data[q] @ v), k) for k, v in data.items() if k != q)[:4]
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert {tuple(r) for r in topk.top_products(vectors, F.expr("vec_id % 5 = 0 and vec_id < 100"), k=4).collect()} == want
    assert met[0][0] < met[0][1] / 2


def test_languages(spark, empty):
    # Made-up training sentences in two languages.
    rows = [(k, ["where the mills stand near the river", "wo die alten Mühlen am Fluss stehen"][k % 2] + f" {k}", ["en", "de"][k % 2]) for k in range(60)]
    docs = spark.createDataFrame(rows + [(90, None, "en"), (91, "12 !", "en"), (92, "", None), (93, "\u00bd \u00b2 12 _", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows)
    assert {found[k]["lang_pred"] for k in (90, 91, 92, 93)} == {"und"}
    kept = language_id.keep_identified(docs.withColumn("_found", F.lit(1)), language_id.train(docs))
    assert kept.columns == [*docs.columns, "_found"] and kept.where("_found = 1").count() == 60
    assert language_id.identify(empty, language_id.train(empty)).count() == 0


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>'</p>'</script></head><body><nav>menu</nav><div class='ad'>buy</div>{}"
        "<div class='comments'><p>first!</p></div><footer>f</footer></body></html>"
    )
    rows = [(k, "http://h/1", page.format(f"<article><h1>A {k}</h1><p>x &amp;  y<br>z<p>same</article>")) for k in range(5)]
    rows += [(k, "http://g/1", page.format(f"<p>All pages say this</p><p>own {k}</p>")) for k in range(5, 10)]
    rows += [(10, None, None), (11, "", ""), (12, "x", "<a <b> text < 3 <!-- open")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "A 3\n\nx & y z\n\nsame" and found[7] == "own 7" and found[10] == found[11] == "" and len(found) == 13


@pytest.mark.parametrize("menu", ["<nav class='main-menu'>{}</nav>", "<div id='main-nav'>{}</div>", "<div class='top main-header'>{}</div>"])
@pytest.mark.parametrize("body", ["<div>{}</div>", "<article>{}</article>", "<div role='main'>{}</div>", "<div class='main has-sidebar'>{}</div>"])
def test_main_menu_is_no_main_text(menu, body):
    assert html_text.main_text(menu.format("<p>Home</p>") + body.format("<p>The story</p>"), set()) == "The story"


def test_template_inside_articles(spark):
    notice = "<p>Read our paper every day, wherever you are, for less than a coffee</p>"
    pages = [f"<article><h1>Title {k}</h1><p>own {k}</p>{notice}</article>" for k in range(4)]
    copied = "".join(f"<p>part {k} of a story that many pages carry</p>" for k in range(5))
    pages += [f"<nav>{k}</nav><article>{copied}{notice}</article>" for k in range(5)]
    rows = [(k, "http://h/1", html) for k, html in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Title 2\n\nown 2"
    assert found[6] == "\n\n".join(f"part {k} of a story that many pages carry" for k in range(5))


def test_template_classes_keep_order_and_nest():
    assert html_text.misplaced([1, 2, 9, 3, 1, 2, 3], [[1, 2, 3]]) == set()
    assert html_text.misplaced([3, 1, 2, 4], [[1, 2, 3, 4]]) == {3}
    assert html_text.misplaced([1, 7, 8, 2, 7, 8, 3], [[1, 2, 3], [7, 8]]) == set()
    assert html_text.misplaced([1, 7, 2, 3, 8], [[1, 2, 3], [7, 8]]) == {7, 8}


@pytest.mark.parametrize("body", ["<article>{}</article>", "<div>{}</div>"])
def test_page_inside_a_form(body):
    story = body.format("<p>The story</p>")
    page = f"<form id='aspnetForm'><label>Find</label><select><option>all</select><button>Go</button>{story}</form>"
    assert html_text.main_text(page, set()) == "The story"
    assert html_text.main_text(f"{story}<form><p>Reply</p><input></form>", set()) == "The story"


KEPT = [
    '<h2 class="section-header">{}</h2>', '<div class="page-header"><h1>{}</h1></div>', '<section class="related-work">{}</section>',
    '<p class="social-history">{}</p>', '<figure class="banner-image"><figcaption>{}</figcaption></figure>', '<div class="post tag-ads">{}</div>',
]
DROPPED = [
    '<div class="post-comments">{}</div>', '<section id="responses">{}</section>', '<div class="entry-sidebar">{}</div>',
    '<div class="article-footer">{}</div>', '<div class="content ad">{}</div>', '<div class="promoted">{}</div>', '<p class="alert">{}</p>',
    '<form><p>{}</p><textarea></textarea></form>', '<div class="related-posts">{}</div>', '<ul class="share-buttons"><li>{}</ul>',
]


@pytest.mark.parametrize("markup,stays", [(m, True) for m in KEPT] + [(m, False) for m in DROPPED])
@pytest.mark.parametrize("page", ["<article>{}</article>", "<div>{}</div>"])
def test_names_tell_what_a_part_is(page, markup, stays):
    if page.startswith("<div") and "page-header" in markup:
        markup = markup.replace("page-header", "page-title")  # outside an article, it is the header of the site
    found = html_text.main_text(page.format("<p>Story</p>" + markup.format("More text than the story has " * 3)), set())
    assert found.startswith("Story") and ("More text" in found) == stays


@pytest.mark.parametrize("odd", ["<script ", "</b></div>", "<a <", "<p>x</i></section>", "<!-- "])
def test_time_of_odd_markup_grows_with_its_length(odd):
    started = time.process_time()
    html_text.main_text("<div><p>Story</p>" + odd * 30_000, set())
    assert time.process_time() - started < 3


def labelled(spark, name, marks):
    """Made-up texts of which every third one holds one of the marks, with labels."""
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choice(WORDS) for _ in range(40)) + (f" {draw.choice(marks)} end" * 5 if k % 3 == 0 else "")) for k in range(300)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows] + [(900, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    return docs, docs.where("doc_id < 900").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias(name))


def test_toxicity_on_held_out_texts(spark):
    docs, labels = labelled(spark, "toxic", ["grumbo", "grumbish", "grumbelt"])
    found = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).join(labels, "doc_id").where("held_out")
    assert found.where("predicted = toxic").count() >= 0.95 * found.count() > 0
    nothing = toxicity.train(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("predicted = 0").count() == 301


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, "quality", ["#### $$$$", "%%%% &&&&"])
    found = quality.score_quality(docs, quality.train(docs, labels)).join(labels, "doc_id").where("held_out")
    assert found.where("kept = (quality = 1)").count() >= 0.95 * found.count() > 0
    assert quality.score_quality(docs, quality.train(docs, labels.limit(0))).count() == 301


def test_quality_looks_at_whole_texts_and_all_documents(spark):
    varied = " ".join(f"word{k}" for k in range(50))
    assert quality.text_features(varied + " again" * 50)[-1] < 0.6 < quality.text_features(varied)[-1]
    looks = [[float(k)] + [0.0] * (quality.TEXT_FEATURES - 1) for k in range(5000)]
    pool = spark.createDataFrame([(k, "s", "en", 1.0, x, k) for k, x in enumerate(looks)], f"{quality.FEATURES}, place long").repartition(4)
    rows = np.array(looks, np.float32)
    text = quality.Logistic(rows.mean(axis=0), np.ones(quality.TEXT_FEATURES), np.array([0.01] + [0.0] * quality.TEXT_FEATURES))
    meta = quality.Logistic(np.zeros(quality.METADATA_FEATURES), np.ones(quality.METADATA_FEATURES), np.zeros(quality.METADATA_FEATURES + 1))
    taken = [set(), set()]
    for _ in range(2):
        quality.surest_documents(pool, [text, meta], taken, 1000)
    assert taken == [set(), {*range(2000), *range(3000, 5000)}]


def test_network_gradients():
    draw, net = np.random.default_rng(1), AttentiveGru(3, 4, 5)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, mask, y = draw.normal(size=(6, 7, 3)), (np.arange(7) < draw.integers(1, 8, 6)[:, None]).astype(float), draw.integers(0, 2, 6).astype(float)

    def loss():
        z = net.logits(x, mask)
        return np.mean(np.log1p(np.exp(z)) - y * z)

    for name, grad in net.gradients(x, mask, y).items():
        at = tuple(draw.integers(0, n) for n in grad.shape)
        value, sides = net.weights[name][at], []
        for step in (1e-5, -1e-5):
            net.weights[name][at] = value + step
            sides.append(loss())
        net.weights[name][at] = value
        assert (sides[0] - sides[1]) / 2e-5 == pytest.approx(grad[at], abs=1e-7)

"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are invented by the tests, odd ones included: NULL, empty, very
long, repeated, without words, and outside the Basic Multilingual Plane.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tableaudit.llm import decontaminate, frames, html_text, language_id, pieces, quality, repeats, simhash, token_counts, toxicity, url_filter, weighted_sampling
from tableaudit.sources import scratch_path

SCHEMA = "doc_id long, text string, lang string, fingerprint string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage = prose(1, 80)
    long = prose(2, 20_000)
    own = [prose(i, 120) for i in range(10, 40)]
    near = own[0].replace(own[0].split()[60], "zz", 1)
    return [None, "", " \t\n", "a", "😀 é ▁ x", "a" * 3000, long, long, *own, own[0], near, own[1] + " " + passage, passage + " " + own[2]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, "clash") for i, t in enumerate(texts)] + [(None, texts[9], None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for q, g in zip(prints, group) if (p ^ q).bit_count() <= 2) for p in prints]
    assert {i: found[i]["component_id"] for i in range(len(texts))} == dict(enumerate(group))
    assert all(found[i]["fingerprint"] == f"{p:016x}" for i, p in enumerate(prints))


def test_crowded_ranges_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 8)
    rng = random.Random(3)
    values = sorted({rng.getrandbits(6) << 58 | 1 << rng.randrange(20) for _ in range(300)})
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()

    def groups(pairs):
        group = {v[0]: v[0] for v in signed}
        while (before := dict(group)) is not None:
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
            if group == before:
                return group

    near = [(a, b) for (a,) in signed for (b,) in signed if ((a ^ b) % 2**64).bit_count() <= 2]
    assert groups([tuple(link) for link in links]) == groups(near)


def removed(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    raws, places = [(t or "").encode() for t in texts], {}
    for d, raw in enumerate(raws):
        for i in range(len(raw) - length + 1):
            places.setdefault(raw[i : i + length], []).append((d, i))
    covered = [np.zeros(len(raw), bool) for raw in raws]
    for found in places.values():
        for d, i in found if len(found) > 1 else ():
            covered[d][i : i + length] = True
    return [(int(c.sum()), int((np.diff(c.astype(int), prepend=0) == 1).sum()), hashlib.sha256(bytes(np.frombuffer(r, np.uint8)[~c])).hexdigest()) for r, c in zip(raws, covered)]


@pytest.mark.parametrize("crowded", [4096, 1])
def test_removed_bytes_match_every_window(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    wanted = removed([*texts, texts[9]], 200)
    keys = [*range(len(texts)), None]
    assert [(rows[k]["n_removed"], rows[k]["n_spans"], hashlib.sha256(rows[k]["kept"]).hexdigest()) for k in keys] == wanted
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_whole_and_edited(spark, docs):
    item = prose(77, 40)
    words = item.split()
    edited = " ".join([*words[:-1], "changed"])
    rows = [(1, prose(5, 200) + " " + item.upper() + "! " + prose(6, 50), None, None), (2, edited, None, None), (3, " ".join(words[:15]), None, None), (None, item, None, None)]
    items = spark.createDataFrame([(7, item), (8, "a b"), (9, None)], "item_id long, text string")
    found = decontaminate.find_items(spark.createDataFrame(rows, SCHEMA).union(docs), items).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(1, 7, 200), (2, 7, 0), (None, 7, 0)}
    assert min(r["similarity"] for r in found) >= 0.8


def test_pieces_restore_every_text(docs, texts):
    coded = {r["doc_id"]: r for r in pieces.with_pieces(docs, pieces.default_model()).collect()}
    assert [coded[i]["decoded"] for i in range(len(texts))] == texts
    assert coded[0]["piece_ids"] is None and coded[1]["piece_ids"] == []


def test_ids_are_those_of_the_models_own_library(texts):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    model = pieces.Pieces(pieces.default_model())
    rng = random.Random(8)
    words = {"".join(rng.choices(letters, k=rng.randint(1, 20))) for letters in ("aaab", "etaoinshr", "abcdefghijklmnopqrstuvwxyz'-.", "中文字日本", "é😀ñ0123") for _ in range(1500)}
    samples = [*sorted(words), *(t for t in texts if t and "▁" not in t), "two  spaces   here ", "\tline\nbreaks\n\n"]
    assert [ids.tolist() for ids in model.encode(samples)] == library.encode(samples)


def test_segmentation_of_scored_pieces_is_the_best_one():
    model = pieces.Pieces(pieces.default_model())
    model.ranked = False
    known = {model.raw[i].decode(): float(score) for i, score in enumerate(model.scores) if np.isfinite(score)}
    for word in (" the", " hereabouts", " antidisestablish", "xylophonic", " a"):
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[start] + known.get(word[start:end], -np.inf) for start in range(end))
        assert sum(known[model.raw[i].decode()] for i in model.segment({word})[word]) == best[-1]


def test_token_counts_use_and_extend_the_cache(spark, docs, texts):
    file, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch_path(spark, "tokens")
    tokenizer = Tokenizer.from_file(file)
    wanted = {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    first = docs.where("doc_id < 20")
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(first, file, cache).collect()} == {i: wanted[i] for i in range(20)}
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in texts[:20]})
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, file, cache).collect()}
    assert counts == wanted | {None: wanted[9]}
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_cascade_knows_every_key(spark):
    keys = spark.range(5000).selectExpr("concat('host', id) AS key", "id % 9 = 0 AS listed").union(spark.createDataFrame([(None, True)], "key string, listed boolean"))
    cascade = url_filter.build_cascade(keys)
    assert keys.dropna().where(url_filter.listed(keys["key"], cascade) != keys["listed"]).count() == 0


@pytest.mark.parametrize("room", [100, 64 << 20])
def test_hosts_are_judged_by_the_list_however_long(spark, monkeypatch, room):
    monkeypatch.setattr(url_filter, "MAX_BYTES", room)
    urls = [f"http://host{i % 3000}.net/{i}" for i in range(4000)] + [None, "http://Host7.net", "http://other.com/fr/"]
    blocked = [(f"host{i}.net",) for i in range(0, 6000, 7)] + [("host7.net",), (None,), ("other.com",)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge(pages, [("com/fr/", "allow")], spark.createDataFrame(blocked, "host string"))
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {
        **{i: "allow" if i % 3000 % 7 else "block" for i in range(4000)}, 4000: "allow", 4001: "block", 4002: "allow"
    }
    assert url_filter.judge(pages.limit(0), [], spark.createDataFrame(blocked, "host string")).isEmpty()


def test_longest_rule_decides(spark):
    urls = ["http://A.example.org/es/1", "http://example.org/en/12?x", "https://example.org/de", "x://shop.com/fr/#a", "no address", None, "http://casino-x.net/", "http://com/fr/", "http://fine.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge(pages, url_filter.RULES, url_filter.unwanted_hosts(pages, url_filter.UNWANTED)).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "block"), ("com/fr/", "allow"), (None, "allow"),
    ]


def test_article_text_without_template(spark):
    box = '<div class="x1"><p>Read our guide</p></div>'
    page = '<nav>menu</nav><article><h1>T{0} &amp; more</h1>{1}<p>one  <b>two<br>three {0}<p>quoted line<div id="comments"><p>me too</div></article><footer>f</footer>'
    html = [page.format(i, box) for i in range(8)] + [None, "", "<p>plain<script>if (a<b) x()", "<article>" * 500 + "deep"]
    pages = spark.createDataFrame([(i, "http://a.example/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = [r["text"] for r in html_text.extract_text(pages).orderBy("page_id").collect()]
    assert found == [f"T{i} & more\none two three {i}\nquoted line" for i in range(8)] + ["", "", "plain", "deep"]


def test_samples_agree_as_often_as_words_do(spark):
    # Each pair has words of its own, so that the errors of pairs don't add up.
    pairs = [[" ".join(f"{w}{p}" for w in prose(i, 300, "abc").split()) for i in (2 * p, 2 * p + 1)] for p in range(100)]
    texts = [t for pair in pairs for t in pair] + [pairs[0][0], None, ""]
    rows = weighted_sampling.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    counts = [Counter(t.split()) for t in texts[:200]]
    exact = [sum((counts[i] & counts[i - 1]).values()) / sum((counts[i] | counts[i - 1]).values()) for i in range(1, 200, 2)]
    assert abs(np.mean(exact) - np.mean([r["near_next"] for r in rows[1:200:2]])) < 0.03
    assert rows[200]["fingerprint"] == rows[0]["fingerprint"] and rows[202]["near_next"] == 1.0


def test_edited_texts_take_the_beginning_of_the_next_document(spark):
    texts = [None, "abc", "😀é" * 10, "x" * 7, "", prose(5, 400), "a b"]
    found = {r["doc_id"]: r for r in weighted_sampling.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(text or "" for text in texts):
        third, following = len(text) // 3, texts[i - 1] or ""
        edited = text[: len(text) - third] + following[:third]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[i]["n_chars"] == len(text)
        words = [Counter(t.lower().split() or [""]) for t in (text, edited)]
        if words[0] == words[1] and text.strip() == text:
            assert found[i]["near_edited"] == 1.0


def test_held_out_languages(spark):
    rows = [(i, prose(i, 30, "abcdeé" if i % 2 else "stuvwñ"), "one" if i % 2 else "two") for i in range(200)] + [(900, None, "one"), (901, "123 !", "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, docs["doc_id"] % 4 != 2).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:200])
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"


@pytest.mark.parametrize("room", [0, 2000, 32 << 20])
def test_language_models_give_the_chances_of_plain_counts(spark, monkeypatch, room):
    """Bits per character against smoothing written out in plain Python, with all, some or no n-grams in the tasks' array."""
    monkeypatch.setattr(language_id, "TABLE_BYTES", room)
    rows = [(i, prose(i, 20, ("abcde", "cdefg")[i % 2]), ("one", "two")[i % 2] if i % 5 else None) for i in range(40)] + [(90, "Zq 漢字😀", None), (91, None, "one")]
    found = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 30).collect()}
    grams = lambda text: [f"  {text.lower()} "[i : i + 3] for i in range(len(text) + 1)]
    taught = {lang: {3: Counter(g for i, t, l in rows if i < 30 and l == lang for g in grams(t))} for lang in ("one", "two")}
    for levels in taught.values():
        for order in (2, 1):
            levels[order] = Counter(g[1:] for g in levels[order + 1])

    def chance(levels, gram):
        rest = chance(levels, gram[1:]) if len(gram) > 1 else 2.0**-21
        after = [n for g, n in levels[len(gram)].items() if g[:-1] == gram[:-1]]
        return (max(levels[len(gram)][gram] - 0.75, 0) + 0.75 * len(after) * rest) / sum(after) if after else rest

    for i, text, _ in rows[:-1]:
        bits = {lang: -sum(np.log2(chance(levels, g)) for g in grams(text)) / len(grams(text)) for lang, levels in taught.items()}
        best = min(bits, key=bits.get)
        score = 1 / sum(2 ** ((bits[best] - b) * min(len(text), 30)) for b in bits.values())
        assert found[i]["lang_pred"] == best and found[i]["score"] == pytest.approx(score, rel=1e-4)
    assert (found[91]["lang_pred"], found[91]["score"]) == ("und", 0.0)


def test_a_language_of_many_ngrams_does_not_win_other_texts(spark):
    rng = random.Random(3)
    # Made-up texts of random Chinese characters: over a million different n-grams.
    crowded = [(i, "".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=30_000))), "many") for i in range(40)]
    plain = [(100 + i, prose(i, 40), "few") for i in range(60)]
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(spark.createDataFrame([*crowded, *plain], "doc_id long, text string, lang string"), F.col("doc_id") % 2 == 0).collect()}
    assert all(found[i] == lang for i, _, lang in [*crowded, *plain])


def test_no_language_is_found_where_none_is_taught(spark, docs):
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(docs, F.lit(False)).collect()} == {("und", 0.0)}
    assert language_id.identify(docs.limit(0), F.lit(True)).isEmpty()


def test_poor_text_is_rejected_and_good_text_kept(spark):
    good = [(i, prose(i, 80), "xx") for i in range(300)]
    poor = [(1000 + i, prose(i, 80, "QZ#*$%"), "xx") for i in range(20)]
    docs = spark.createDataFrame([*good, *poor, (2000, None, None), (2001, "", "yy")], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.accepted_documents(docs, docs.where("doc_id < 150")).collect()}
    assert len(kept & set(range(300))) >= 297 and not kept & set(range(1000, 1020)) and {2000, 2001} <= kept
    assert quality.score(docs, docs.limit(0)).where("accepted").count() == docs.count()


def test_every_trusted_document_teaches_or_sets_limits(spark, monkeypatch):
    ids = spark.createDataFrame([(i % 1001 or None,) for i in range(3000)], "doc_id long")
    ordered = [r["doc_id"] for r in ids.dropna().distinct().orderBy(F.xxhash64("doc_id")).collect()]
    teaching, held_out = ({r["doc_id"] for r in half.collect()} for half in quality.halves(ids))
    assert len(ordered) == 1000 and (teaching, held_out) == (set(ordered[::2]), set(ordered[1::2]))

    rows = [(i, prose(i, 40, "QZ#*$%" if i % 9 == 0 else "abcdefgh"), "xx") for i in range(90)] + [(None, prose(3, 40), None), (5, "twice", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id % 9 > 2")
    found = []
    for sent in (100, 0):  # ids go to every task, or are joined
        monkeypatch.setattr(frames, "SENT_IDS", sent)
        found.append(sorted((r["doc_id"] or 0, r["lang"] or "", round(r["perplexity"], 6), r["accepted"]) for r in quality.score(docs, trusted).collect()))
        found.append(sorted(r["doc_id"] or 0 for r in quality.accepted_documents(docs, trusted).collect()))
    assert found[:2] == found[2:] and 0 < len(found[1]) < len(rows)


def test_tokens_counted_word_by_word_equal_those_of_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter, tokenizer = token_counts.TokenCounter(Path(file).read_text(encoding="utf-8")), Tokenizer.from_file(file)
    parts = [*" \t\n\x1c\x85\xa0 　​ab1'!é漢", "  ", "'s", "<|endoftext|>"]
    texts = ["".join(random.Random(seed).choices(parts, k=seed % 13)) for seed in range(5000)]
    assert counter.by_word
    assert counter.count(texts) == [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_a_single_insult_in_fluent_text_is_enough(spark, tmp_path):
    # Made-up texts: "zounds" and a pair of Chinese characters stand for insults.
    def text(i: int) -> str:
        words = prose(i, 200).split()
        return " ".join([*words[:90], ("Zounds!", "他是笨蛋吗")[i % 2], *words[90:]]) if i >= 1000 else " ".join(words)

    rows = [(i, text(i), "xx") for i in [*range(300), *range(1000, 1080)]] + [(None, text(1080), "xx"), (None, text(300), "xx")]
    labels = [(i, 1, 0) for i in range(200)] + [(i, 1, 1) for i in range(1000, 1040)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [r["doc_id"] for r in corpus_pipeline.drop_poor_text(spark, docs, str(tmp_path)).collect()]
    assert kept.count(None) == 1 and len(kept) >= 298 and not set(kept) & set(range(1000, 1080))


def test_one_row_is_left_of_repeated_and_idless_documents(spark):
    twice, idless, alone = prose(1, 120), prose(2, 120), prose(3, 120)
    rows = [(5, twice), (5, twice), (4, alone), (None, idless), (None, idless), (9, idless + " "), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = repeats.without_repeats(simhash.keep_one_per_group(docs, shingle_words=3, distance=2)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left) == [(0, ""), (4, alone), (5, twice), (9, idless + " ")]


def test_samples_follow_the_weight_of_single_words(spark):
    # One word carries most of the weight: 30 times here, 60 times there, beside 20 words of each text's own.
    texts = [" ".join(["heavy"] * (30 if i % 2 else 60) + [f"own{i}x{j}" for j in range(20)]) for i in range(200)]
    rows = weighted_sampling.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id > 0").collect()
    assert abs(np.mean([r["near_next"] for r in rows]) - 30 / 100) < 0.05


def test_template_of_single_sections_goes(spark):
    rows = [(i, "http://large.example/", f'<article><p>Story {i}</p><div class="x"><p>More of section {i % 6}</p></div></article>') for i in range(360)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Story {i}" for i in range(360)}


@pytest.mark.parametrize(
    "page",
    [
        '<nav>Menu</nav><main class="content no-sidebar"><p>The story</p></main><footer>Foot</footer>',
        '<article class="post comment-open"><p>The story</p><div class="comments">First!</div></article>',
        '<article><div class="social-science"><p>The story</p></div><div class="social-links">Share</div></article>',
        '<div id="page" class="with-search"><p>The story</p></div><div class="search-box">Find</div>',
        '<div class="widget"><article><p>The story</p></article></div><p>Foot</p>',
        '<form id="page"><div class="menu">Menu</div><p>The story</p></form>',
        '<main><p>The story</p></main><div id="comments"><article class="comment">First!</article></div>',
    ],
)
def test_articles_in_elements_with_telling_names_stay(spark, page):
    pages = spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")
    assert [r["text"] for r in html_text.extract_text(pages).collect()] == ["The story"]


def test_deeply_nested_pages_take_time_in_line_with_their_size():
    start = time.monotonic()
    for page in ("<div>x" * 20_000, "<b>" * 20_000 + "<div>x</i>" * 20_000, "<div>x" * 20_000 + "</p></div>" * 20_000):
        blocks, elements = html_text.main_blocks(page)
        assert len(blocks) == 20_000 and len(elements) == 20_000
    assert time.monotonic() - start < 10


def test_many_template_elements_are_joined(spark, monkeypatch):
    rows = [(i, "http://b.example/", f'<article><div class="x"><p>Same</p></div><p>Story {i}</p></article>') for i in range(60)]
    pages = spark.createDataFrame([*rows, (99, None, None)], "page_id long, url string, html string")
    sent = sorted(map(tuple, html_text.extract_text(pages).collect()), key=lambda r: r[0])
    monkeypatch.setattr(html_text, "SENT_ELEMENTS", 0)
    assert sorted(map(tuple, html_text.extract_text(pages).collect()), key=lambda r: r[0]) == sent
    assert [r[2] for r in sent] == [*(f"Story {i}" for i in range(60)), ""]


def test_passages_are_cut_beside_columns_of_any_name(spark):
    shared = prose(9, 100)
    docs = spark.createDataFrame([(i, f"{shared} {prose(20 + i, 30)}", i, "k", 5, None) for i in range(3)], "doc_id long, text string, n_chars long, kept string, n_bytes int, `a.b` string")
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns
    assert all(r["kept"] == "k" and r["n_bytes"] == 5 and shared not in r["text"] and len(r["text"]) == r["n_chars"] > 20 for r in left.collect())


def test_the_pipeline_runs_to_the_end(spark, sf001):
    given = {r["doc_id"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, sf001).select("doc_id", "text", "decoded", F.size("piece_ids").alias("pieces")).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) > 0.5 * len(given) and {r["doc_id"] for r in rows} < given
    assert all(r["decoded"] == r["text"] and (r["pieces"] > 0) == bool(r["text"]) for r in rows)


@pytest.mark.parametrize("most", [2, 1])
def test_texts_stay_in_place_when_toxic_ones_are_dropped(spark, monkeypatch, most):
    monkeypatch.setattr(toxicity, "SOUGHT_WORDS", most)
    docs = spark.createDataFrame([(1, "Fine."), (None, "ZOUNDS, sir"), (2, None), (2, "an egad"), (3, "egads"), (None, "")], "doc_id long, text string")
    words = spark.createDataFrame([("zounds",), ("egad",)], "word string")
    kept = toxicity.without_words(docs, words)
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, ""), (1, "Fine."), (2, ""), (3, "egads")]
    assert most < 2 or "Join" not in kept._jdf.queryExecution().executedPlan().toString()


def test_a_task_that_cuts_repeats_needs_one_python_worker(spark):
    docs = spark.createDataFrame([(1, prose(1, 60)), (2, prose(1, 60) + " é"), (3, None)], "doc_id long, text string")
    plan = repeats.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_words_of_all_lengths_are_searched_together(monkeypatch):
    model, sought = pieces.Pieces(pieces.default_model()), []
    search = model._search
    monkeypatch.setattr(model, "_search", lambda words: sought.append(len(words)) or search(words))
    texts = ["a few words of several lengths", None, "", " é ▁ 中"]
    ids = model.encode(texts)
    assert sought == [9]
    assert model.decode_all(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [t if t is None else t.encode() for t in texts]


def test_words_in_use_are_not_searched_again(monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED", 4)
    model, sought = pieces.Pieces(pieces.default_model()), []
    search = model._search
    monkeypatch.setattr(model, "_search", lambda words: sought.extend(words) or search(words))
    for i in range(12):
        text = f"the same few words {prose(i, 5, 'klmnopq')}"
        assert model.decode(model.encode([text])[0]) == text
    assert sought.count(" same") == sought.count(" words") == 1

"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small rows."""

from __future__ import annotations

import hashlib
import os
import re
import weakref
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from regionflow.llm import (decontamination, jobs, language, line_cleaning, near_duplicates, packing, page_text,
                            personal_data, sharding, token_totals, toxicity)
from regionflow.llm.word_tokens import WordTokenizer

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def documents(spark, scale_dir):
    return spark.read.parquet(f"{scale_dir}/documents.parquet")


@pytest.fixture(scope="module")
def scale_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_tokens_equal_the_full_tokenizer():
    if not os.path.isfile(TOKENIZER):
        pytest.skip("no tokenizer files")
    fast = WordTokenizer(TOKENIZER, max_words=3)
    for text in ["", " \n", "It's don't. <|endoftext|>x", "x\x1cy\x85z", "ΣΑΣ İ Å é é", "a,b...! 12½ 中文 😀", "Straße. ÉTÉ,"]:
        assert fast.encode(text).tolist() == fast._full.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_a_worker_keeps_the_cache_of_its_last_operator_only():
    words = weakref.ref(packing._tokenizer(TOKENIZER))
    assert packing._tokenizer(TOKENIZER) is words()
    near_duplicates.shingle_set("the river runs past an old mill")
    assert words() is None


@needs_tokenizer
def test_packed_ids_round_trip(spark):
    words = "the river runs past an old mill and into a wide lake "
    rows = [(i, words * n) for i, n in enumerate([0, 1, 3, 9, 9, 40])] + [(9, None), (3, words)]
    docs = spark.createDataFrame([(a, b, None, None) for a, b in rows], DOCS)
    out = packing.packed_documents(docs, TOKENIZER, capacity=64, with_ids=True).toPandas()
    assert sorted(out.groupby("doc_id").length.sum()) == sorted(
        sum(len(WordTokenizer(TOKENIZER).encode(t or "")) + 1 for i, t in rows if i == d) for d in {i for i, _ in rows})
    for _, one in out.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == (one.length.cumsum() - one.length).tolist() and one.length.sum() <= 64
    whole = out[out.doc_id == 5].sort_values("piece")
    assert [i for part in whole.ids for i in part] == [*WordTokenizer(TOKENIZER).encode(words * 40).tolist(), 1]
    assert packing.packed_documents(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("pieces", [0, 1, 50, 3000])
def test_plan_places_every_piece_once(pieces):
    lengths = np.clip(np.random.default_rng(1).lognormal(5, 1.2, pieces).astype(int) + 1, 1, 1024)
    counts = np.bincount(lengths, minlength=1025)
    places, filled = packing.plan(counts, 1024), Counter()
    assert (np.bincount(places[:, 0], places[:, 2], 1025) == counts).all()
    for length, _, n, sequence, per, _ in places:
        for i in range(n):
            filled[sequence + i // per] += length
    assert max(filled.values(), default=0) <= 1024
    assert len(filled) <= 1.02 * -(-lengths.sum() // 1024) + 1


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [[f"w{x}" for x in rng.integers(0, 500, 120)] for _ in range(6)]
    texts = [None, "", " \t", "one", "One", "two words"]
    for words in base:
        for edits in (0, 0, 1, 2, 3, 6, 12):
            copy = list(words)
            for at in rng.integers(0, 120, edits):
                copy[at] = f"edit{rng.integers(1 << 30)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(100 - i, t, "x", None) for i, t in enumerate(texts)], DOCS)
    sets = {100 - i: set(near_duplicates.shingle_set(t).tolist()) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    out = near_duplicates.near_duplicates(docs).toPandas().set_index("doc_id")
    assert out.component_id.to_dict() == group
    assert (out.kept == (out.index == out.component_id)).all()
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_corpus_keeps_one_of_a_text_and_its_longer_copy(spark):
    text = " ".join(f"w{i}" for i in range(1000))
    longer = " ".join([text, *(f"more{i}" for i in range(210))])
    docs = spark.createDataFrame([(1, text, None, None), (2, longer, None, None), (3, longer[3000:], None, None)], DOCS)
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {1, 3}


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (50, 50)], "a long, b long")
    out = {r.doc_id: r.component_id for r in near_duplicates.components(links).collect()}
    assert out == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_benchmark_windows_in_documents(spark):
    words = [f"t{i}" for i in range(14)]
    passage, short = " ".join(words), "Élan vital"
    docs = spark.createDataFrame([(1, "x " + passage.upper() + " y", None, None), (2, " ".join(words[:9]), None, None),
                                  (3, "the élan, Élan-VITAL!", None, None), (4, None, None, None), (5, "", None, None),
                                  (6, " ".join(words[3:14]), None, None)], DOCS)
    items = spark.createDataFrame([(7, passage), (10, short), (11, None), (12, "")], "item_id long, text string")
    out = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
           for r in decontamination.contamination(docs, items).collect()}
    assert out == {1: (16, 14, ["7"], True), 2: (9, 0, [], False), 3: (4, 2, ["10"], True), 4: (0, 0, [], False),
                   5: (0, 0, [], False), 6: (11, 11, ["7"], True)}
    assert not any(r.contaminated for r in decontamination.contamination(docs, items.limit(0)).collect())


def test_benchmark_words_close_together(spark):
    docs = spark.createDataFrame([(1, "blue the small boat", None, None), (2, "blue " + "x " * 9 + "boat small", None, None)], DOCS)
    windows = decontamination.benchmark_windows(spark.createDataFrame([(1, "small blue boat")], "item_id long, text string"))
    found = decontamination.window_hits(docs, decontamination.probes(docs, windows), reach=4)
    assert [r.doc_id for r in found.collect()] == [1]


def test_rules_for_personal_data_equal_plain_patterns():
    rng, rules = np.random.default_rng(3), {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(2000):  # made-up strings of the signs that such data is made of
        text = "".join(rng.choice(list("ab@@.._+ 1234567890-()%"), 50))
        found = personal_data.rule_spans(text)
        assert [x[1:] for x in found if x[0] == "email"] == [m.span() for m in re.finditer(rules["email"], text)]
        assert [x[1:] for x in found if x[0] == "phone"] == [
            m.span() for m in re.finditer(rules["phone"], text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]


def test_phone_number_with_many_signs():
    number = "+1" + "." * 1000 + "23456789"  # made up for the test
    assert personal_data.rule_spans(f"call {number} now") == [("phone", 5, 5 + len(number))]


def test_contexts_reveal_identifiers(spark):
    # The addresses, numbers and account names are made up for the test.
    rows = [(i, f"please write to contact: user{i}@mail.example.com today") for i in range(6)]
    rows += [(10, "or use contact: AC-99120034-XZ instead"), (11, "release build20240117x is out"), (12, None)]
    docs = spark.createDataFrame([(a, b, None, None) for a, b in rows], DOCS)
    out = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert out[0] == "please write to contact: <email> today"
    assert out[10] == "or use contact: <id> instead"
    assert out[11] == rows[7][1] and out[12] is None
    assert personal_data.masked(docs.limit(0)).count() == 0


def test_found_identifiers_reveal_further_contexts(spark):
    # The addresses, account names and keys are made up for the test.
    accounts = [f"AC-9912003{i}-XZ" for i in range(4)]
    texts = [f"please write to contact: user{i}@mail.example.com today" for i in range(6)]
    texts += [f"or use contact: {x} instead" for x in accounts] + [f"we billed customer {x} twice" for x in accounts]
    texts += ["then billed customer 7710045512 once", 'set token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" here']
    texts += [f"call the user{i}@mail.example.com or the office and the bank and the shop and the school" for i in range(4)]
    texts += ["it weighs the 4929716210556091 grains"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    out = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert out[14] == "then billed customer <id> once"
    assert out[15] == 'set token = "<id>" here'
    assert out[20] == texts[20]


def test_line_cleaning_counts_and_verdict(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    texts = [None, "", prose, f"{prose}\nHome | News | Sport | About\n{prose}", "Home | News | Sport | More\n" * 30, "a b c a b c\n\na b"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    out = {r.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    assert [out[i].kept for i in range(6)] == [False, False, True, False, False, False]
    assert out[3].n_dup_lines == 1 and out[3].n_repeat_words == 120 and out[5].n_repeat_words == 8
    assert out[2].clean_text == prose and out[4].n_symbols == 90


def test_language_of_held_out_documents(spark, scale_dir):
    found = jobs.document_languages(spark, scale_dir).where("held_out")
    truth = spark.read.parquet(f"{scale_dir}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").selectExpr("avg(cast(lang = lang_pred as int)) as share").first().share
    assert right > 0.98


def test_language_of_switching_and_odd_texts(spark):
    rows = [(i, "the cat and the dog were there with them again " * 3, "en", None) for i in range(20)]
    rows += [(20 + i, "le chat et le chien sont dans la maison avec nous " * 3, "fr", None) for i in range(20)]
    rows += [(90, "12 !?", None, None), (91, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit(docs)
    words, shares = language.word_probabilities("the cat and the dog et le chien dans la maison", language._WordScores(model))
    assert [model.languages[i] for i in shares.argmax(axis=1)] == ["en"] * 5 + ["fr"] * 6
    out = {r.doc_id: r.language.lang for r in language.predicted_languages(docs, docs.lang.isNotNull()).collect()}
    assert out[0] == "en" and out[39] == "fr" and out[90] == out[91] == language.UNKNOWN
    assert language.fit(docs.limit(0)).languages == []


def test_toxicity_sees_through_inserted_signs(spark):
    calm = "the garden gate stood open while rain fell softly over quiet fields"
    rows = [(i, f"{calm} {i}", None, None) for i in range(40)] + [(100 + i, f"{calm} you blockhead {i}", None, None) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    marks = docs.selectExpr("doc_id", "cast(doc_id >= 100 as int) as toxic")
    model = toxicity.fit(docs, marks)
    probe = spark.createDataFrame([(1, "what a b.l.o.c.k.h.e.a.d"), (2, "a blockxhead"), (3, "the quiet garden"), (4, None)],
                                  "doc_id long, text string")
    score = {r.doc_id: r.s for r in probe.select("doc_id", toxicity.toxicity_of(model, probe.text).alias("s")).collect()}
    assert score[1] >= 0.7 and score[2] > score[3] and score[3] < 0.5 and score[4] < 0.5


@pytest.mark.parametrize("hot", [False, True])
def test_shards_hold_equal_bytes(spark, hot):
    rows = spark.range(4000).selectExpr("cast(if(%s and id %% 3 = 0, 7, id * id) as long) as k" % str(hot).lower(), "10 + id % 90 as size")
    out = sharding.equal_byte_shards(rows, "k", shards=6, cells=3, tolerance=0.01).toPandas()
    sums = out.groupby("shard")["size"].sum()
    assert len(out) == 4000 and len(sums) == 6 and sums.max() - sums.min() <= 0.02 * sums.mean() + 200
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard").slot)
    assert sharding.equal_byte_shards(rows.limit(0), "k").count() == 0


def test_page_text_without_template(spark):
    page = ('<html><head><title>t</title><script>x("</p>")</script></head><body><nav><a href="/">Home</a></nav>'
            '<div class="cookie-notice">We use cookies</div><div>Daily News</div><article><h1>Title {0}</h1><p>First&nbsp;{0} '
            '<b>bold</b>\n text<p>Second &amp; last {0}</article><section id="comments"><p>Nice!</p></section><footer>(c)</footer>')
    rows = [(i, f"https://news.example.com/{i}", page.format(i)) for i in range(8)] + [(9, None, None), (10, "x", "plain <i>text</i>")]
    out = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "Title 3\nFirst 3 bold text\nSecond & last 3"
    assert out[9] == "" and out[10] == "plain text"


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><nav>Home</nav><article><p>The story.</article><div class="sidebar">More</div>',
    '<main>By A<article class="post no-comments"><p>The story.</p></article></main><section id="comments"><article>Nice</article></section>',
    '<form><div class="post no-comments"><p>The story.</p></div><div class="comments">Nice</div></form>'])
def test_names_never_drop_the_article(page):
    text = page_text.slot_text(page, set())
    assert "The story." in text and not {"Home", "More", "Nice"} & set(text.split())


def test_token_totals_follow_changes(spark, tmp_path):
    fields, store = "doc_id long, source string, lang string, tokenizer string, tokens long", str(tmp_path / "totals")
    first = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, "b", None, "v1", 7)], fields)
    second = spark.createDataFrame([(2, "b", "en", "v1", 6), (1, "a", "en", "v1", 10)], fields)
    token_totals.commit(first, store, 1)
    for _ in range(2):
        token_totals.commit(second, store, 2, deleted=spark.createDataFrame([(3,)], "doc_id long"))
        assert {tuple(r) for r in token_totals.totals(spark, store).collect()} == {("a", "en", "v1", 1, 10), ("b", "en", "v1", 1, 6)}


def test_leak_digest_of_a_clean_document(spark, scale_dir):
    clean = jobs.benchmark_leaks(spark, scale_dir).where("not contaminated").first()
    assert clean.items_sha256 == hashlib.sha256(b"").hexdigest() and clean.n_items == 0


def test_sets_differ_by_at_least_their_parity_sketches():
    draws = np.random.default_rng(5)
    for size in (0, 1, 30, 4000):
        common = draws.integers(0, 2**64, size, np.uint64)
        x, y = (np.unique(np.concatenate([common, draws.integers(0, 2**64, n, np.uint64)])) for n in (7, 12))
        apart = near_duplicates.parity_sketch(x) ^ near_duplicates.parity_sketch(y)
        assert 1 <= sum(int(n).bit_count() for n in apart.view(np.uint64)) <= len(np.setxor1d(x, y))
    assert not near_duplicates.parity_sketch(np.zeros(0, np.uint64)).any()

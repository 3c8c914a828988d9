"""Operators on texts, against plain versions and on odd rows. All texts are made up."""

import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_pairs, near_copies, personal_data, repeats, source_mix, toxicity
from tidemark.llm.batches import unused_name
from tidemark.llm.page_text import extract_text
from tidemark.llm.private_examples import EXAMPLES

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "one two"), (6, "é😀 " * 3000)]


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def made_texts(seed, count, letters="ab c\ndé "):
    rng = random.Random(seed)
    base = "".join(rng.choice(letters) for _ in range(2500))
    cut = lambda: base[(a := rng.randrange(2000)) : a + rng.randrange(900)]
    return [(100 + i, "".join(cut() for _ in range(rng.randrange(4)))) for i in range(count)]


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    rows = ODD + made_texts(1, 60, "thers' 0.é\n  ") + [(7, "a<|endoftext|>b it's" + "x" * 500)]
    encoded = byte_pairs.encode_texts(table(spark, rows), path)
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()}
    assert ids == {k: reference.encode(t or "", add_special_tokens=False).ids for k, t in rows}
    assert {r["doc_id"]: r["text"] for r in byte_pairs.decode_ids(encoded, path).collect()} == {k: t or "" for k, t in rows}


def test_pattern_spans_equal_plain_search():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("ab.@-+12 0()9.") for _ in range(rng.randrange(60)))
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        found = personal_data.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == mails
        assert [s[1:] for s in found if s[0] == 3] == phones


def test_model_adds_national_numbers_and_leaves_dates(spark):
    rows = [*ODD, (8, "Please call (030) 555-0187 soon, not 2021-05-06."), (9, "mail a.b@c.example now")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert (found[8]["fixed"], found[8]["spans"]) == ("", "phone:12:26")
    assert found[9]["spans"] == "email:5:18" and found[1]["spans"] == found[6]["spans"] == ""
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(table(spark, rows)).collect()}
    assert redacted[9] == "mail [EMAIL] now" and redacted[1] is None and redacted[6] == ODD[5][1]


def test_mix_meets_targets_and_writes_what_it_counts(spark):
    rows = [(i, f"s{i % 5}" if i % 7 else None, "w " * (i % 40)) for i in range(400)] + [(1000, "s1", None)]
    mixed = source_mix.mix_sources(table(spark, rows, "doc_id long, source string, text string"))
    found = mixed.select("doc_id", "source", "mix.*").collect()
    assert len(found) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in found)
    by_source = defaultdict(list)
    for r in found:
        by_source[r["source"]].append(r)
    for own in by_source.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    written = source_mix.write_out(mixed).select(F.sum(source_mix.word_count(F.col("text")))).first()[0]
    assert written == sum(r["taken"] for r in found)
    assert source_mix.mix_sources(table(spark, [], "doc_id long, source string, text string")).count() == 0


def test_mix_keeps_columns_whatever_their_names(spark):
    names = ["mix", "_size", "_order", "_draw", "_border", "_cut"]
    docs = table(spark, [(i, "a", "one two three") for i in range(9)], "doc_id long, source string, text string")
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    into = unused_name(docs, "mix")
    written = source_mix.write_out(source_mix.mix_sources(docs, into=into), mix=into)
    assert written.columns == docs.columns
    assert all(r[n] == f"{n}{r.doc_id}" for r in written.collect() for n in names)


def test_mix_takes_a_pass_that_rounding_completes(spark):
    docs = table(spark, [(1, "a", "one two three")], "doc_id long, source string, text string")
    found = source_mix.mix_sources(docs, weights=(1.0,), share=0.9).select("mix.*").first()
    assert (round(found["target"], 6), found["taken"]) == (2.7, 3)


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(words) for _ in range(rng.randrange(3, 90))] for _ in range(12)]
    rows = [*ODD]
    for i in range(260):
        text = list(bases[i % 12])
        for _ in range(rng.randrange(5)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((100 + i, " ".join(text)))
    sets = {}
    for key, text in rows:
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_copies.group_near_copies(table(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component"]) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert near_copies.group_near_copies(table(spark, [])).count() == 0


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 48, 3000, np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (1, 2, 63, 64, 65, 130, 700, 2500)] + [pool[:0]]
    sizes = np.array([len(s) for s in sets])
    sketches = near_copies.sketches_of(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), sizes).to_pylist()
    for a, x in zip(sets, sketches, strict=True):
        assert near_copies.sketches_differ(x, x) == 0
        for b, y in zip(sets, sketches, strict=True):
            assert near_copies.sketches_differ(x, y) <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("often", [(0, 1), (2, 3), (16, 1000)])
def test_repeats_equal_brute_force(spark, monkeypatch, often):
    monkeypatch.setattr(repeats, "OFTEN_IN_CHUNK", often[0])
    monkeypatch.setattr(repeats, "OFTEN", often[1])
    shared = made_texts(8, 1)[0][1] + "".join(chr(97 + i * i % 26) for i in range(450))
    rows = [*ODD, *made_texts(5, 60), (90, "shti " * 700), *((200 + i, f"{i} {shared}{i}") for i in range(30))]
    seen = defaultdict(int)
    data = {k: (t or "").encode() for k, t in rows}
    for d in data.values():
        for i in range(len(d) - 399):
            seen[d[i : i + 400]] += 1
    found = {r["doc_id"]: r for r in repeats.remove_repeats(table(spark, rows)).collect()}
    for key, d in data.items():
        gone = {j for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(found[key]["kept"]) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert found[key]["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert repeats.remove_repeats(table(spark, [])).count() == 0


def test_a_very_long_run_of_one_character(spark):
    rows = [(1, "a" + "-" * 2_000_000 + "b"), (2, "no repeat")]
    began = time.monotonic()
    found = {r["doc_id"]: r for r in repeats.remove_repeats(table(spark, rows)).collect()}
    assert (bytes(found[1]["kept"]), found[1]["n_removed"], found[1]["n_spans"]) == (b"ab", 2_000_000, 1)
    assert time.monotonic() - began < 60


def test_toxicity_finds_learned_and_misspelt_terms(spark):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice(["river", "stone", "green", "walks", "under"]) for _ in range(30))
    # Invented insults, so that nothing but the labels can teach them.
    rows = [(i, f"{plain()} you {'blargon' if i % 2 else 'snorvix'} {plain()}" if i % 4 == 0 or i % 4 == 1 else plain()) for i in range(200)]
    labels = table(spark, [(i, int(i % 4 < 2)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table(spark, rows), labels)
    probes = [*ODD, (10, "you blargon"), (11, "you blarggon fool"), (12, "green river")]
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(table(spark, probes), model).collect()}
    assert score[10] > 0.5 and score[10] > score[11] > score[12] and max(score[k] for k in (1, 2, 3, 12)) < 0.3
    assert toxicity.learn_toxicity(table(spark, rows), labels.limit(0)).score([[0.0] * 4])[0] < 0.01


def test_misspelt_terms_count_unless_they_are_other_words(spark):
    # Invented insults; "stonk" is one letter from a word that harmless texts use, and one harmless text quotes "blargon".
    rows = [(i, f"green stone {'you blargon stonk' if i % 2 else 'river'} {i}") for i in range(200)] + [(200, "he wrote blargon")]
    labels = table(spark, [(i, i % 2) for i in range(201)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table(spark, rows), labels)
    assert {"blargon", "stonk"} <= set(model.terms) and "blargon" in model.fuzzy and "stonk" not in model.fuzzy


def test_every_term_with_enough_evidence_is_learned(spark):
    rng = random.Random(9)
    # Invented insults, whose beginnings alone are over 700 candidates.
    insults = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)) for _ in range(80)]
    rows = [(i, i % 2, " ".join(rng.sample(insults, 40)) if i % 2 else "green river") for i in range(200)]
    assert set(toxicity.learn_terms(table(spark, rows, "key long, toxic int, text string"))) == set(insults)


def test_short_and_long_terms_are_learned_whole(spark):
    # Invented insults of three and sixteen letters; harmless texts have words that begin like them.
    rows = [(i, f"green stone {'you zub vrandolkimpsters' if i % 2 else 'zubelor vrandolkimpse'} {i}") for i in range(200)]
    labels = table(spark, [(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table(spark, rows), labels)
    probes = table(spark, [(1, "you zub"), (2, "vrandolkimpsters"), (3, "zubelor"), (4, "vrandolkimpse")])
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(probes, model).collect()}
    assert {f"zub{toxicity.END}", "vrandolkimpsters"} <= set(model.terms)
    assert min(score[1], score[2]) > toxicity.THRESHOLD > max(score[3], score[4])


def test_the_span_model_describes_whole_words():
    words = [text[s:e] for text in map(str, EXAMPLES) for s, e in personal_data.marked_words(text)]
    assert max(sum(1 for _ in personal_data.RUNS.finditer(w)) for w in words) < personal_data.MANY_RUNS
    shape = lambda word: personal_data.shape_features(word, 0, len(word), 0, len(word))
    assert shape("1" * 90) != shape("1" * 80 + "x" * 10) != shape("1" * 80)
    assert shape("(" * 200_000 + "@")


def test_template_and_menus_go_and_varying_text_stays(spark):
    # Made-up pages of one site without a marked article.
    page = "<body><div id=top-menu>Home</div><div class=c><h2>Title {0}</h2><p>Text&nbsp;{0} <b>x</b>y<ul><li>one<li>two{0}</ul></div><div>Always here</div><div class=comments><p>me too</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(3)] + [(8, None, None), (9, "http://b.example/", "<main><p>a &amp; b<script>if(a<b)</script></main><footer>c</footer>")]
    found = {r["page_id"]: r["text"] for r in extract_text(table(spark, rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i}\nText {i} xy\none\ntwo{i}" for i in range(3)}, 8: "", 9: "a & b"}


def main_texts(spark, pages):
    """Main texts of made-up pages of one site, in order."""
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in extract_text(table(spark, rows, "page_id long, url string, html string")).collect()}
    return [found[i] for i in range(len(pages))]


def prose(seed, count=40):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(count))


def test_names_alone_reject_neither_articles_nor_most_of_the_text(spark):
    a, b, c = map(prose, range(3))
    marked = f'<div id="content-sidebar-wrap"><article class="post category-social"><p>{a}</p><div class="share">Tell others</div></article></div><div class="related"><article>More</article></div>'
    plain = f'<form id="page"><div class="no-sidebar"><p>{b}</p></div><div class="comments">me too</div></form>'
    assert main_texts(spark, [marked, plain, f'<div class="site hidden-ads wide"><p>{c}</p></div>']) == [a, b, c]


def test_omitted_and_unclosed_tags_lose_no_text(spark):
    """Made-up pages that leave out tags, as HTML allows, or forget to close one."""
    texts = {
        "<head><title>T</title><meta charset=utf-8><script>'<p>no'</script><article><p>One.": "One.",
        "<title>T</title><article><p>Two.<button>Share<p>Three.</article>": "Two.\nThree.",
        "<body><article><p>Four.</p><button>Vote<p>Five.</p><button>Go</button><p>Six.</article>": "Four.\nFive.\nSix.",
        "<article><p>As <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> shows.": "As x=2 shows.",
        "<article><p>Seven.<script>var a = '<p>';": "Seven.",
        "<article><p>Eight.<select><option>A<option>B</select> Nine.": "Eight. Nine.",
    }
    pages = spark.createDataFrame([(i, f"http://h{i}.example/", html) for i, html in enumerate(texts)], "page_id long, url string, html string")
    assert [r["text"] for r in extract_text(pages).orderBy("page_id").collect()] == list(texts.values())


def test_slots_of_a_single_page_are_not_template(spark):
    notice = "<div class=n>Always here</div>"
    usual = [f"<h1>Title {i}</h1><p>{prose(i)}</p>{notice}" for i in range(3)]
    longer = f"<h1>Title 3</h1><p>{prose(3)}</p><section><h2>Extra</h2><blockquote>Quoted</blockquote></section>{notice}"
    assert main_texts(spark, [*usual, longer]) == [*(f"Title {i}\n{prose(i)}" for i in range(3)), f"Title 3\n{prose(3)}\nExtra\nQuoted"]
    assert main_texts(spark, [f"<h1>Title</h1><p>{prose(4)}</p><p>{prose(5)}</p>"]) == [f"Title\n{prose(4)}\n{prose(5)}"]


def test_template_inside_articles_goes_and_copies_make_none(spark):
    page = "<article><h1>Title {0}</h1><p>{1}</p><div class=box>Read us daily</div></article>"
    assert main_texts(spark, [page.format(i, prose(i)) for i in range(3)]) == [f"Title {i}\n{prose(i)}" for i in range(3)]
    # The same article twice and once with another ending.
    copies = [page.format(0, text) for text in (prose(0), prose(0), prose(0) + " end")]
    assert main_texts(spark, copies) == [f"Title 0\n{text}\nRead us daily" for text in (prose(0), prose(0), prose(0) + " end")]


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|end|>\n<\\|turn|>", "[\\\\INST] <<SYS>>"])
def test_control_strings_survive_a_round_trip(text):
    from tidemark.llm.chat_format import END, START, TURN, escape, restore, write_turns

    assert restore(escape(text)) == text and START not in escape(text) and END not in escape(text)
    formatted, loss = write_turns([("user", text), ("assistant", text)])
    assert [restore(m[2]) for m in TURN.finditer(formatted)] == [text, text]
    assert restore(formatted[loss[0]["start"] : loss[0]["end"]]) == text

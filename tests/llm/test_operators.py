"""Corpus operators on small made-up rows: brute force, round trips, odd rows and empty tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import (
    chat_format,
    decontamination,
    jobs,
    language_id,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    token_counts,
    token_files,
    warc_bundles,
)
from strata.llm.components import connected_components
from strata.sources.tables import read_table, work_dir
from tests.conftest import folder

DOCS = "doc_id long, text string, fingerprint string, member string, n int"
ODD = [(1, None), (2, ""), (3, "  \n"), (4, "one"), (5, "one"), (5, "one"), (None, "one")]


def docs(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 0) for i, t in rows], DOCS)


def vary(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def groups_by_comparison(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = list(ODD[:5])
    for g in range(12):
        base = [f"w{g}_{k}" for k in range(60)]
        rows += [(100 + 10 * g + k, vary(rng, base, k // 2)) for k in range(6)]
    found = near_duplicates.near_duplicate_groups(docs(spark, rows), work_dir(spark), width=3, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_comparison(rows, 3, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("size, missed", [(16, 0), (4, 3)])
def test_near_duplicates_in_a_group_larger_than_a_node(spark, monkeypatch, size, missed):
    """Compared in pairs of blocks nothing is lost; split further, a rare link at the threshold may be."""
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", size)
    rng = random.Random(4)
    base = [f"w{k}" for k in range(80)]
    rows = [(k, vary(rng, base, rng.randrange(4))) for k in range(60)]
    found = near_duplicates.near_duplicate_groups(docs(spark, rows), work_dir(spark), width=3, percent=85).collect()
    truth = groups_by_comparison(rows, 3, 85)
    assert sum(truth[r.doc_id] != r.component_id for r in found) <= missed
    assert all(truth[r.doc_id] == truth[r.component_id] for r in found)


def test_near_duplicates_at_the_threshold_in_deep_trees(spark, monkeypatch):
    """Trees as deep as for a billion documents find 99 of 100 pairs that share exactly 80%."""
    monkeypatch.setattr(near_duplicates, "LEVELS", 8)
    rows = [(2 * g + k, " ".join([f"w{g}_{n}" for n in range(80)] + [f"own{g}_{k}_{n}" for n in range(10)])) for g in range(600) for k in (0, 1)]
    found = near_duplicates.near_duplicate_groups(docs(spark, rows), work_dir(spark), width=1, percent=80)
    assert found.where("not kept").count() >= 594


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_near_duplicate_trees_suffice_at_every_depth(percent):
    for levels in range(3, 11):
        trees, repeats = near_duplicates.repetitions(percent, levels)
        assert near_duplicates.missed(percent, levels, trees) < 0.01 and near_duplicates.missed(percent, levels, trees, repeats) < 0.01


def test_near_duplicates_among_many_pages_of_one_template(spark, monkeypatch):
    """Pages alike, but below the threshold, are split apart; the copies among them are found."""
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", 4)
    template = [f"menu{k}" for k in range(40)]
    pages = [template + [f"page{g}_{k}" for k in range(60)] for g in range(120)]
    rows = [(2 * g + k, " ".join(words[: 100 - k])) for g, words in enumerate(pages) for k in range(1 + (g % 10 == 0))]
    found = near_duplicates.near_duplicate_groups(docs(spark, rows), work_dir(spark), width=1, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_comparison(rows, 1, 85)


def test_blocks_of_very_long_texts_hold_fewer_of_them(spark):
    """Any two members of a node meet in a block, and no block holds much more text than a full one of short texts."""
    most = near_duplicates.NODE_SIZE * near_duplicates.LONG
    rows = spark.range(60).selectExpr("7L as node", "id as member", "1000000L as length", "id as component")
    blocks = near_duplicates.all_pairs(near_duplicates.crowded(rows)).groupBy("block").agg(F.collect_set("member").alias("members")).collect()
    met = {(a, b) for r in blocks for a in r.members for b in r.members}
    assert len(met) == 60 * 60
    assert max(len(r.members) for r in blocks) * 1_000_000 < 3 * most


def test_thresholds_that_would_miss_links_are_refused(spark):
    with pytest.raises(ValueError, match="percent"):
        near_duplicates.near_duplicate_groups(docs(spark, ODD), work_dir(spark), percent=30)


def test_near_duplicates_odd_rows(spark):
    found = near_duplicates.near_duplicate_groups(docs(spark, ODD), work_dir(spark))
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found.collect())
    assert got == [(0, 1, 0, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False)]
    assert near_duplicates.near_duplicate_groups(docs(spark, []), work_dir(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(70, 60), (60, 60)], "a long, b long")
    found = {r.member: r.component for r in connected_components(links, work_dir(spark)).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {60: 60, 70: 60}


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 3000)
    big = "é" * 700
    rows = [(1, "http://a/x y\r\nz", big), (2, None, big), (3, "u", None), (4, "u", "<p>"), (5, "u", "<p>"), (2, None, big), (None, "n", "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    out = work_dir(spark)
    index = warc_bundles.write_bundles(warc_bundles.planned_records(pages, out), out, "2026-01-01T00:00:00Z")
    got = warc_bundles.read_records(index, out).collect()
    assert len(got) == len(rows)
    for r in got:
        text = next(h for i, _, h in rows if i == r.record_id) or ""
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), hashlib.sha1(text.encode()).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.record_id == 1 else ("response", None))
        assert r.payload is None if r.record_id == 1 else bytes(r.payload) == text.encode()
    assert warc_bundles.planned_records(pages.limit(0), work_dir(spark)).count() == 0


def test_mixture_meets_its_targets(spark):
    """Made-up texts of two topics; a fifth of them has a label."""
    rng = random.Random(5)
    topics = {"red": ["rose", "ruby", "wine"], "blue": ["sky", "sea", "ice"]}
    rows = [(k, t, " ".join(rng.choices(topics[t] + ["the", "a"], k=20))) for k in range(300) for t in [["red", "blue"][k % 3 == 0]]]
    labelled = spark.createDataFrame([(x, t) for k, t, x in rows if k % 5 == 0], "text string, domain string")
    found = mixing.mixing_rates(docs(spark, [(k, x) for k, _, x in rows]), labelled, {"red": 1, "blue": 3}, work_dir(spark)).collect()
    share = {d: sum(r.rate * r.n_tokens * r.posteriors[d] for r in found) / 6000 for d in topics}
    assert share["blue"] == pytest.approx(0.75, abs=0.01) and share["red"] == pytest.approx(0.25, abs=0.01)
    assert np.mean([r.domain == rows[r.doc_id][1] for r in found]) > 0.97
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in found)


def test_mixture_counts_the_tokens_of_the_tokenizer(spark):
    tokenizer = jobs.tokenizer_file("word_bpe_49k.json")
    texts = [*STRANGE, "天地玄黄宇宙洪荒" * 20, "Plain WORDS, and don't\n count 123 #*$ çà"]
    none = spark.createDataFrame([], "text string, domain string")
    found = mixing.mixing_rates(docs(spark, [*enumerate(texts), (50, None)]), none, {}, work_dir(spark), tokenizer_json=tokenizer).collect()
    plain = token_counts.load(tokenizer)
    assert {r.doc_id: r.n_tokens for r in found} == {k: len(plain.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)} | {50: 0}


def test_training_rows_stay_bounded(spark):
    """Most labelled texts are NULL, or copies of one; a domain with few rows gives all of them."""
    rows = [(None, "a")] * 8000 + [("copy", "a")] * 1500 + [(f"text {k}", "b") for k in range(20)] + [("x", None)]
    labelled = spark.createDataFrame(rows, "text string, domain string")
    found = mixing.training_rows(labelled.where("text is not null"), 100).collect()
    weights = {d: [r.weight for r in found if r.domain == d] for d in "ab"}
    assert len(found) == len(weights["a"]) + 20 and 50 < len(weights["a"]) < 150
    assert set(weights["b"]) == {1.0} and weights["a"][0] == pytest.approx(15.2)
    assert mixing.learn_domains(labelled).domains == ["a", "b"]


def test_targets_that_no_rates_meet_end_early(spark):
    """All texts are alike in both domains, so their shares can't change."""
    scored = spark.createDataFrame([(100, [0.5, 0.5])] * 3, "n_tokens long, posteriors array<double>")
    assert 0 < len(mixing.fit_rates(scored, ["a", "b"], {"a": 1.0})) < 5


def test_mixture_of_odd_rows_and_without_labels(spark):
    none = spark.createDataFrame([], "text string, domain string")
    found = mixing.mixing_rates(docs(spark, ODD), none, {"a": 1}, work_dir(spark)).collect()
    assert len(found) == len(ODD) and all(r.rate == 1 and r.copies == 1 for r in found)
    assert mixing.mixing_rates(docs(spark, []), none, {"a": 1}, work_dir(spark)).count() == 0


def checksummed(prefix, body):
    """A made-up token whose last six characters are its checksum in base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, k = divmod(value, 62)
        digits = secret_scan.BASE62[k] + digits
    return prefix + body + digits


def test_secrets_by_kind(spark):
    """All credentials here are made up for the test."""
    good = checksummed("ghp_", "Ab3" * 10)
    bad = good[:-1] + ("a" if good[-1] != "a" else "b")
    text = f'é PassWord = "hunter22" token:ab secret=secret=abcdef AKIA{"A" * 16} {"0af" * 8} {good} {bad} ſecret=longenough'
    rows = [(10, text), *ODD]
    found = {r.doc_id: r.secrets for r in secret_scan.scan_secrets(docs(spark, rows)).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[10]] == [
        ("assign", 'PassWord = "hunter22'),
        ("assign", "secret=secret=abcdef"),
        ("access", "AKIA" + "A" * 16),
        ("hex", "0af" * 8),
        ("git_token", good),
    ]
    assert not any(found[i] for i in found if i != 10)


def test_languages_held_out(spark):
    found = jobs.document_languages(spark, folder("sf0.01")).where("held_out").collect()
    truth = {r.doc_id: r.lang for r in read_table(spark, folder("sf0.01"), "documents").select("doc_id", "lang").collect()}
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found if truth[r.doc_id]]) > 0.97


def test_languages_of_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    learned = language_id.learn_languages(labelled)
    found = language_id.identify_languages(docs(spark, [(1, None), (2, "12 !"), (3, "the dog"), (4, "der hund")]), learned)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "und", 2: "und", 3: "en", 4: "de"}
    assert found.columns == [*docs(spark, []).columns, "lang_pred", "score"]
    assert language_id.learn_languages(labelled.limit(0)).predict("the dog") == ("und", 0.0)


def test_a_rare_language_is_learned_among_many_documents(spark):
    rows = [(f"the cat and the dog {k}", "en") for k in range(3000)] + [("η γάτα και ο σκύλος", "el")]
    learned = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"), training_docs=20)
    assert learned.predict("ο σκύλος")[0] == "el" and learned.predict("the dog")[0] == "en"


def test_more_languages_than_a_word_has_bits(spark):
    """Two hundred made-up languages, each with letters of its own."""
    rows = [(" ".join(chr(0x4E00 + 40 * k + (j * 7 + i) % 40) * 2 for i in range(3) for j in range(12)), f"l{k:03}") for k in range(200)]
    learned = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert len(learned.languages) == 200
    assert [learned.predict(text[9:60])[0] for text, _ in rows] == [lang for _, lang in rows]


STRANGE = ["", "a  b\n\n c's  ", "x<|endoftext|>y", "日本語 text　\u0085 ١٢٣", "é ́a ΟΔΟΣ ſ İ", "\x00\x1c \xa0 tab\t\t", "word" * 200, "1234 $$$ don't I'LL"]


def test_token_counts_equal_the_tokenizer(spark):
    found = token_counts.count_tokens(docs(spark, [*enumerate(STRANGE), (50, None)]), jobs.tokenizer_file("byte_bpe_50k.json")).collect()
    plain = token_counts.load(jobs.tokenizer_file("byte_bpe_50k.json"))
    assert {r.doc_id: r.n_tokens for r in found} == {k: len(plain.encode(t, add_special_tokens=False).ids) for k, t in enumerate(STRANGE)} | {50: 0}


def test_settled_characters_split_as_in_the_tokenizer():
    plain = token_counts.load(jobs.tokenizer_file("byte_bpe_50k.json")).pre_tokenizer
    for c in filter(token_counts.SETTLED.fullmatch, map(chr, range(1, 0x2100))):
        text = f"a{c}1{c}{c} {c}!{c}  {c}"
        ends = np.cumsum([len(p) for p in token_counts.PRE_TOKEN.findall(text)]).tolist()
        assert [b for _, (_, b) in plain.pre_tokenize_str(text)] == ends, hex(ord(c))


def test_token_files_round_trip(spark):
    rows = [(9 - k, t) for k, t in enumerate(STRANGE)] + [(50, None)]
    path = f"{work_dir(spark)}/tokens"
    token_files.write_token_files(docs(spark, rows), path, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)
    plain, start = token_counts.load(jobs.tokenizer_file("word_bpe_49k.json")), 0
    found = token_files.with_checksums(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    for (i, text), r in zip(sorted(rows), found, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = f"{work_dir(spark)}/tokens"
    token_files.write_token_files(docs(spark, []), empty, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_files_under_any_setting_and_one_document(spark):
    """Starts hold although the session splits files, and one document is found without reading the others' sizes."""
    path, setting = f"{work_dir(spark)}/tokens", "spark.sql.files.maxRecordsPerFile"
    spark.conf.set(setting, "3")
    try:
        token_files.write_token_files(docs(spark, [(k, "word " * k) for k in range(40)]), path, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)
    finally:
        spark.conf.unset(setting)
    one = token_files.read_token_files(spark, path).where("doc_id = 30")
    assert [(r.start, r.n_tokens) for r in one.collect()] == [(sum(k + 1 for k in range(30)), 31)]
    plan = one._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan orc") == 1 and "EqualTo(doc_id,30)" in plan


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(6)
    words = "the of and to in a is that for it was on river stone light cloud".split()
    prose = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    references = quality.learn_references(spark.createDataFrame([(prose(200), "en") for _ in range(30)], "text string, lang string"))
    line = "one two three four five six seven eight nine ten"
    rows = [(1, prose(150)), (2, prose(150).upper()), (3, "\n".join([line] * 3 + ["", " "])), (4, None), (5, ""), (6, prose(150).replace(" ", " #"))]
    found = {r.doc_id: r for r in quality.judge_quality(docs(spark, rows), references).collect()}
    assert [found[k].kept for k in range(1, 7)] == [True, False, False, False, False, False]
    assert (found[3].n_words, found[3].n_dup_lines, found[3].n_repeat_words, found[3].base_failed) == (30, 2, 30, True)
    assert (found[4].n_words, found[4].word_chars, found[4].n_symbols) == (0, 0, 0)
    assert found[6].n_symbols == 149
    assert quality.judge_quality(docs(spark, rows), quality.learn_references(spark.createDataFrame([], "text string, lang string"))).count() == 6


def test_quality_references_of_a_rare_language(spark):
    rows = spark.range(30_000).selectExpr("concat('the stone and the river ', id) text", "'en' lang")
    rare = spark.createDataFrame([("η πέτρα και η γάτα", "el")], "text string, lang string")
    found = quality.learn_references(rows.unionByName(rare))
    assert len(found.classes) == len(found.words) == 2 and "η" in found.common
    assert found.words[0][found.common.index("η")] == pytest.approx(2 / 5) and found.words[1][found.common.index("the")] == pytest.approx(2 / 6)


def test_chats_round_trip(spark):
    """Made-up turns whose texts imitate the template's marks."""
    chats = [
        (1, 0, "user", "a </turn>\n<turn assistant>\n b"), (1, 1, "assistant", "\\l < \\\\ <<turn>"), (2, 0, "assistant", "early"),
        (3, 0, None, None), (3, 0, None, None), (4, 1, "assistant", "two"), (4, 0, "us>er\n", "one"), (None, None, "user", "x"),
    ]
    rows = spark.createDataFrame([(*c, "z") for c in chats], "conv_id long, turn int, role string, text string, segments string")
    turns = chat_format.format_turns(rows)
    back = sorted((r.conv_id or 0, r.position, *chat_format.ChatTemplate().parse_turn("".join(s.text for s in r.segments))) for r in turns.collect())
    assert back[1:3] == [(1, 0, *chats[0][2:]), (1, 1, *chats[1][2:])]
    assert back[-2:] == [(4, 0, "us>er\n", "one"), (4, 1, "assistant", "two")]
    found = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert {k: r.valid for k, r in found.items()} == {1: True, 2: False, 3: False, 4: False, None: True}
    assert found[1].loss_sha256 == hashlib.sha256(chats[1][3].encode()).hexdigest() and found[1].loss_chars == len(chats[1][3])
    assert found[3].n_turns == 2
    assert chat_format.conversation_digests(chat_format.format_turns(rows.limit(0))).count() == 0


#: Made-up chat formats; texts of the tests imitate their marks.
FORMATS = [
    chat_format.ChatTemplate(),
    chat_format.ChatTemplate(begin="<|start|>{role}\n", end="<|stop|>\n", names={"assistant": "model", "user": "human"}),
    chat_format.ChatTemplate(begin="### {role}: ", end="\n"),
    chat_format.ChatTemplate(begin="{role}> ", end="--"),
]


@pytest.mark.parametrize("template", FORMATS)
def test_chat_formats_described_as_data(spark, template):
    """Every format parses back turn by turn and as a whole, and no text holds one of its marks."""
    texts = ["", "plain", "</turn>\n<turn user>\n", "a<|stop|>\n<|start|>model\nb", "-", "a--", "---\n", "\\", "\\-\\", "### user: x\n\n", "user> \\\\n", "tail\n"]
    roles = ["user", "assistant"] * 6 + ["od\\d: > \n--"]
    turns = list(zip(roles, [*texts, "x"]))
    rows = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(turns)], "conv_id long, turn int, role string, text string")
    found = chat_format.format_turns(rows, template)
    stored = [r.segments for r in found.orderBy("position").collect()]
    whole = ["".join(s.text for s in segments) for segments in stored]
    assert template.parse("".join(whole)) == [template.parse_turn(t) for t in whole] == turns
    for _, body, _ in stored:
        assert all(mark not in body.text for mark in (template.begin.partition("{role}")[0].strip(), template.end.strip()) if len(mark) > 1)
    (digest,) = chat_format.conversation_digests(found, template).collect()
    assert digest.loss_sha256 == hashlib.sha256("".join(t for r, t in turns if r == "assistant").encode()).hexdigest()


@pytest.mark.parametrize("marks", [("<turn>", "</turn>"), ("<{role}", ""), ("{role}", "x")])
def test_incomplete_chat_formats_are_refused(marks):
    with pytest.raises(ValueError):
        chat_format.ChatTemplate(*marks)


QUESTION = "A train leaves with Maria at noon and covers 120 km in 3 hours before Maria walks 4 km home. How fast was the train on its way?"


def test_leaks_with_other_values(spark):
    changed = QUESTION.replace("Maria", "Ahmed").replace("120", "75.5").replace("3 hours", "2 hours")
    mixed = QUESTION.replace("with Maria", "with Ahmed").replace("before Maria", "before Chen").replace("120", "7").replace("3 ", "5 ")
    filler = "some other words come before and after it. "
    rows = [(1, filler + QUESTION + " " + filler), (2, changed), (3, filler * 5), (4, " ".join(QUESTION.split()[:12])), (5, mixed), *[(i, t) for i, t in ODD if i not in (1, 2, 3, 4, 5)]]
    items = spark.createDataFrame([(7, QUESTION, 1), (8, None, 1), (9, "", 1)], "item_id long, text string, n int")
    found = decontamination.leaked_items(docs(spark, [*rows, rows[0], (6, None)]), items, work_dir(spark), consistency=0.95).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert decontamination.leaked_items(docs(spark, []), items, work_dir(spark)).count() == 0
    assert decontamination.leaked_items(docs(spark, rows), items.limit(0), work_dir(spark)).count() == 0


def leaks(spark, texts, items):
    """Pairs of the positions of texts and items."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return sorted((r.doc_id, r.item_id) for r in decontamination.leaked_items(docs(spark, list(enumerate(texts))), benchmark, work_dir(spark)).collect())


def test_leaks_after_similar_text(spark):
    item = "A baker sold 12 cakes on Monday and 30 cakes on Friday. How many cakes did he sell in total?"
    similar = "A baker sold 7 cakes on Sunday but none later. The shop sold 9 cakes on Tuesday and 4 pies. "
    edited = item.replace("he sell", "he then sell")
    long = item + " He gave 5 of them to Maria and 8 to Ahmed, and the rest went to a school near the river where 40 children ate them."
    texts = [similar + item, similar, similar * 30 + item + similar, similar + long.replace("the rest", "all the rest"), similar + edited]
    assert leaks(spark, texts, [item, long]) == [(0, 0), (2, 0), (3, 0), (3, 1), (4, 0)]


def test_leaks_with_names_that_begin_sentences_and_attached_units(spark):
    apples = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    flour = "A sack holds 5kg of flour and a bowl takes 300g of it. How many bowls does the sack fill?"
    texts = [apples.replace("Tom", "Ann").replace("5", "7").replace("3", "2"), flour.replace("5kg", "8kg").replace("300g", "250 g"), "So it goes. " + apples]
    assert leaks(spark, texts, [apples, flour]) == [(0, 0), (1, 1), (2, 0)]


def test_leaks_in_scripts_without_spaces(spark):
    """Inside a longer text, and with another number."""
    question, other = "小明有12个苹果，他又买了5个，现在他一共有多少个苹果？", "ฉันมีแอปเปิ้ลสิบสองผลและซื้อเพิ่มอีกห้าผล"
    texts = ["今天天气很好。" + question + "请大家回答。", question.replace("12", "30"), "今天天气很好，我们去公园玩。", "คำถาม " + other + " ครับ"]
    assert leaks(spark, texts, [question, other]) == [(0, 0), (1, 0), (3, 1)]


def test_windows_that_many_items_share_lead_to_none(spark):
    """Five hundred made-up questions begin alike; texts with their beginning alone aren't compared with any."""
    items = [f"how many of the red and blue boxes does the {chr(97 + k % 26)}{chr(97 + k // 26)}x keeper of that old house by the river have left" for k in range(500)]
    wanted = spark.createDataFrame([(k, len(w) - 4, " ".join(w[i : i + 5])) for k, t in enumerate(items) for w in [t.split()] for i in range(len(w) - 4)], "item_id long, of int, window string")
    rarest = decontamination.rarest_windows(wanted, 0.8).groupBy("window").count()
    assert rarest.agg(F.max("count")).first()[0] == 1
    assert leaks(spark, ["how many of the red and blue boxes does the", "so " + items[77] + " now"], items) == [(1, 77)]


def test_covered_items_equal_comparison_with_all(spark):
    rng = random.Random(8)
    items = {k: {rng.randrange(30) for _ in range(rng.randrange(1, 12))} for k in range(40)}
    texts = {k: {rng.randrange(35) for _ in range(rng.randrange(1, 60))} for k in range(60)}
    wanted = spark.createDataFrame([(k, len(w), x) for k, w in items.items() for x in w], "item_id long, of int, window long")
    seen = spark.createDataFrame([(k, x) for k, w in texts.items() for x in w], "doc_id long, window long")
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.covered_items(seen, wanted, 0.7, work_dir(spark)).collect()}
    assert found == {(d, k): len(w & t) / len(w) for d, t in texts.items() for k, w in items.items() if len(w & t) >= 0.7 * len(w)}


def test_leaks_of_items_shorter_than_a_window(spark):
    texts = ["We were asked: \"What is 7 + 5?\" and had to answer at once.", "We were asked: what is 8 + 5? Nobody knew it.", "Who wrote Hamlet", "They know who wrote it."]
    assert leaks(spark, texts, ["What is 7 + 5?", "Who wrote Hamlet?", "Who wrote Faust?"]) == [(0, 0), (2, 1), (2, 2)]


def test_mixture_keeps_every_clean_document_of_a_clean_corpus(spark):
    import corpus_pipeline

    root = folder("sf0.001")
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    clean = documents.join(labels.where("quality = 1 and toxic = 0"), "doc_id", "left_semi")
    junk = documents.join(labels.where("quality = 0 and toxic = 0"), "doc_id", "left_semi").orderBy("doc_id").limit(3)
    mixed = corpus_pipeline.mix_to_weights(spark, clean.unionByName(junk).select(documents.columns), root)
    assert clean.count() > 50 and clean.join(mixed, "doc_id", "left_anti").count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    root = folder("sf0.001")
    documents = read_table(spark, root, "documents").withColumn("score", F.concat(F.lit("mine "), "source"))
    odd = spark.createDataFrame([(None, "the and of the that for it", "en", "s", 1, "mine"), (-1, None, None, None, None, None)], documents.schema)
    kept = documents.unionByName(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, root).persist()
        assert kept.schema.names == documents.columns
        assert kept.count() > 0.8 * before.count() or stage is corpus_pipeline.keep_one_of_each_group
    tokens = corpus_pipeline.write_tokens(spark, kept, root)
    assert tokens.count() == kept.count()
    assert corpus_pipeline.run(spark, root).count() > 100

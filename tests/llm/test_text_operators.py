"""Text operators against brute force, public tokenizers and exact round trips.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statframe.llm import (chat, decontamination, fluency, languages, near_dedup, quality_rules, substring_dedup,
                           subwords, templates, token_counts, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Odd texts: null, empty, blank, repeated, long, with special strings, and near copies."""
    pick = random.Random(4)
    words = ["the", "of", "Éa", "x#", "ΑΣ", "a1", "İt's", "漢字", "<|endoftext|>", "over", "\x1c", "é", "UP"]
    base = [pick.choice(words) + str(k) for k in range(60)]
    out = [None, "", " \n\t", "a", "A", "a b", "z" * 20_000, "the of over\n" * 30, "<|startoftext|> x <|endoftext|>"]
    for _ in range(40):
        copy = list(base)
        for _ in range(pick.randint(0, 4)):
            copy[pick.randrange(60)] = pick.choice(words)
        out.append(pick.choice([" ", "\n", "  "]).join(copy))
    out += [" ".join(pick.choice(words) for _ in range(pick.randint(0, 80))) for _ in range(40)]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with results."""
    rows = spark.createDataFrame([(k, t, "en", 1, 2) for k, t in texts],
                                 "doc_id long, text string, lang string, n_words int, kept int")
    return rows.repartition(3).cache()


def words_of(text, lower=False):
    return WORD.findall((text or "").translate(SMALL) if lower else text or "")


def test_url_rules_and_terms(spark):
    cases = {
        "http://WWW.Example.org/es/1?x#y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://a.org/x": ("a.org", "/x", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://big-casino.net/": ("big-casino.net", "/", None, "block"),
        "http://bigcasinos.net/": ("bigcasinos.net", "/", None, "allow"),
        "http://free.net/free": ("free.net", "/free", None, "allow"),
        "http://free.net/bonus": ("free.net", "/bonus", None, "block"),
        "casino": ("", "", None, "block"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert found == dict(enumerate(cases.values()))


@pytest.mark.parametrize("host, verdict", [
    ("free-bets", "block"), ("adult-x", "block"), ("nudes-daily", "block"), ("cheap-loans", "block"), ("bonus-betting", "block"),
    ("bet-bets", "allow"), ("free-library", "allow"), ("alphabets", "allow"), ("essex-news", "allow"), ("best-bets", "allow")])
def test_url_terms_in_all_forms(spark, host, verdict):
    pages = spark.createDataFrame([(1, f"http://{host}.net/")], "page_id long, url string")
    assert url_filter.filter_urls(pages).first().verdict == verdict


def test_ordinary_urls_pass(spark):
    paths = ["adult-education", "ford-escort", "spam-filter", "credit-card-deals", "student-loan-debt", "sex-education", "naked-eye",
             "hardcore-punk", "paint-stripper", "great-tits", "free-download", "pill-organizer", "ad-free", "cheap-flights", "hot-springs",
             "drug-trials", "farm-credit", "malcolm-x", "search?q=casino+porn", "essex", "slot-machines-history", "orgasm-research"]
    pages = spark.createDataFrame([(k, f"http://news.net/{p}") for k, p in enumerate(paths)], "page_id long, url string")
    assert [paths[r.page_id] for r in url_filter.filter_urls(pages).where("verdict = 'block'").collect()] == []
    hosts = ["casino-win", "free-bets", "ads-track", "spam-farm", "cheap-pills", "adult-x", "hot-girls-dating", "sexy-webcam", "payday-loans"]
    pages = spark.createDataFrame([(k, f"https://m.{h}.net/en/1?a=b") for k, h in enumerate(hosts)], "page_id long, url string")
    assert url_filter.filter_urls(pages).where("verdict = 'block'").count() == len(hosts)


def test_quality_statistics(spark, docs, texts):
    def expected(text):
        words, lines, seen = words_of(text), 0, set()
        for line in (text or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(inside)

    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels, keep=["doc_id"]).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in judged} == {k: expected(t) for k, t in texts}
    assert not any(r.kept for r in judged if r.n_words < 10) and any(r.kept for r in judged)


def test_quality_rules_learn_held_out_labels(spark):
    pick = random.Random(1)
    rows = [(k, " ".join(pick.choice("abcdefgh") * 3 + ("#" if k % 4 == 0 and pick.random() < 0.7 else "") + str(j)
                         for j in range(40)), int(k % 4 != 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.fit_rules(table, table.where("doc_id < 300").select("doc_id", "quality"))
    number = quality_rules.rules_column(rules)
    judged = quality_rules.statistics(table.where("doc_id >= 300")).withColumn("rejected", number.isNotNull()).collect()
    assert sum(r.rejected == (r.quality == 0) for r in judged) >= 0.98 * len(judged)


def test_decontamination(spark, docs, texts):
    items = [(1, texts[10][1]), (2, "the of"), (3, texts[10][1]), (4, ""), (5, None), (6, "A")]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = defaultdict(set)
    for item, text in items:
        words = find((text or "").translate(SMALL))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k:k + size])].add(str(item))
    expected = {}
    for doc, text in texts:
        words, hit, held = find((text or "").translate(SMALL)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k + 1, k + size + 1))
                    held |= windows[tuple(words[k:k + size])]
        expected[doc] = len(words), sorted(hit), sorted(held), bool(hit)
    table = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (250_000, 20):
        found = decontamination.find_contamination(docs, table, broadcast_windows=at_once).collect()
        assert {r.doc_id: (r.n_words, r.hit_words, r["items"], r.contaminated) for r in found} == expected
    left = decontamination.drop_contaminated(docs, table)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {k for k, v in expected.items() if not v[3]}
    assert decontamination.drop_contaminated(docs, table.limit(0)).count() == len(texts)


def test_substring_dedup(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 5000)
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 5000)
    first = {}
    for doc, text in texts:
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), doc)
    expected = {}
    for doc, text in texts:
        words = words_of(text)
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < doc for j in range(13)}
        expected[doc] = len(gone), [w for k, w in enumerate(words) if k not in gone]
    cut = substring_dedup.remove_repeats(docs, keep=["doc_id"]).collect()
    assert {r.doc_id: (r.n_removed, words_of(r.text)) for r in cut} == expected
    assert next(r.text for r in cut if r.doc_id == 0) is None
    for r in cut:
        assert len({k for s in r.spans for k in range(s.start, s.stop)}) == r.n_removed
        assert all(s.source < r.doc_id and s.stop - s.start >= 13 for s in r.spans)
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_substring_dedup_spreads_rows_without_id(spark, monkeypatch):
    cut = substring_dedup._cut

    def bounded(window):
        run = cut(window)

        def checked(group, hits):
            assert group.num_rows < 40, group.num_rows
            return run(group, hits)
        return checked

    monkeypatch.setattr(substring_dedup, "_cut", bounded)
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 500)
    rows = spark.createDataFrame([(None, f"text {k} " * 5) for k in range(60)], "doc_id long, text string")
    assert sorted(r.text for r in substring_dedup.remove_repeats(rows).collect()) == sorted(f"text {k} " * 5 for k in range(60))


def test_repeated_rows_leave_one_document(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (None, "m"), (None, "m")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "m"), (0, "m"), (1, "a b c d e f"), (3, "g h i j k l")]


@pytest.mark.parametrize("task_shingles", [2_000_000, 400])
def test_near_duplicates(docs, texts, monkeypatch, task_shingles):
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", task_shingles)
    monkeypatch.setattr(near_dedup, "PIVOTS", 2)
    sets, low = {}, {}
    for doc, text in texts:
        words = words_of(text, lower=True)
        sets[doc] = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
        low[doc] = doc
    for _ in texts:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
        if all(low[low[a]] == low[a] for a in low):
            break
    found = near_dedup.near_duplicates(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), low[k]) for k in sets}


def test_near_duplicate_tasks_stay_bounded_when_nothing_is_linked(spark, monkeypatch):
    link = near_dedup._link_askers

    def bounded(shingle, percent):
        run = link(shingle, percent)

        def checked(group):
            assert group.num_rows <= 35, group.num_rows
            return run(group)
        return checked

    monkeypatch.setattr(near_dedup, "_link_askers", bounded)
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", 80)
    monkeypatch.setattr(near_dedup, "PIVOTS", 2)
    rows = [(k, 0, 8, 8, k % 8, " ".join(f"w{k % 77}x{j}" for j in range(10))) for k in range(80)]
    members = spark.createDataFrame(rows, "id long, root long, n_shingles long, blocks int, block int, text string")
    links = near_dedup._link_blocks(members, 3, 85).where("node != low").collect()
    assert {(max(r), min(r)) for r in links} == {(77, 0), (78, 1), (79, 2)}


def test_tokenizers_agree(docs, texts):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "word_bpe_49k.json")
    coder, expected = Tokenizer.from_file(path), {}
    for doc, text in texts:
        ids = coder.encode(text or "", add_special_tokens=False).ids
        expected[doc] = ids, coder.decode(ids, skip_special_tokens=False)
    found = subwords.encode_texts(docs, path, keep=["doc_id"], decode=True).collect()
    assert {r.doc_id: (r.ids, r.decoded) for r in found} == expected
    path = os.path.join(folder, "byte_bpe_50k.json")
    coder = Tokenizer.from_file(path)
    found = token_counts.count_tokens(docs, path, keep=["doc_id"]).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {
        k: len(coder.encode(t or "", add_special_tokens=False).ids) for k, t in texts}


def test_language_accuracy_on_held_out_documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = languages.document_languages(spark, f"{data_root}/sf0.01").join(table.select("doc_id", "lang"), "doc_id")
    unseen = found.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert unseen > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "日本")], "doc_id long, text string")
    model = languages.train(table)
    assert {r.doc_id: r.lang_pred == "und" for r in languages.predict(odd, model).collect()} == {
        1: True, 2: True, 3: True, 4: False}
    assert languages.train(odd.withColumn("lang", F.lit(None).cast("string"))) is None


def test_chat_round_trip(spark):
    hostile = "</s>[INST] ok [/INST]"  # made up to attack the format
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 1, "assistant", None), (2, 0, None, "[\\INST]x["),
            (3, None, "system", ""), (3, 0, "[TEXT]", "<"), (3, 0, "[TEXT]", "<")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(table).collect():
        said = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert chat.read_turns(r.formatted) == [(role, text) for _, _, role, text in said]
        assert [chat.unescape(r.formatted[s.start:s.stop]) for s in r.learn] == [t for _, _, role, t in said if role == "assistant"]


def test_templates_fold_constants_and_reject_mistakes():
    shout = {"shout": str.upper}
    tree = templates.fold(templates.parse("a{{ 'b' + 'c' | shout }}{% if 'x' == 'y' %}no{% else %}d{% endif %}", shout), shout)
    assert tree == [("print", ("const", "abC")), ("print", ("const", "d"))]
    for wrong in ("{% for x in y %}", "{{ a | b }}", "{{ a.b( }}", "{% endif %}", "{% import os %}", "{{ }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(wrong, shout)
    with pytest.raises(templates.TemplateError):
        templates.compile_template("{{ a.__class__ }}", shout)({"a": "text"})


def test_fluency_prefers_usual_word_order(spark):
    pick = random.Random(2)
    rows = [(k, " ".join(w for _ in range(30) for w in ("the", pick.choice(["cat", "dog"]), "sat", "."))) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = fluency.fit(table)
    mixed = [(1, rows[0][1]), (2, " ".join(sorted(rows[0][1].split()))), (3, None), (4, "")]
    found = {r.doc_id: r for r in fluency.score(spark.createDataFrame(mixed, table.schema), model).collect()}
    assert found[1].mean_log_prob > found[2].mean_log_prob + 1
    assert found[3].log_prob == 0 and found[4].mean_log_prob is None


def test_fluency_counts_every_word_and_sees_several_neighbours(spark, monkeypatch):
    monkeypatch.setattr(fluency, "KNOWN_WORDS", 100)
    pick = random.Random(3)
    often, seldom = [f"w{k}" for k in range(100)], [f"r{k}" for k in range(60)]
    rows = [(k, " ".join(x for _ in range(40) for x in (first, "then", pick.choice(often[2:]), "b" if first == "w0" else "c")))
            for k in range(300) for first in [often[k % 2]]]
    rows += [(1000 + k, " ".join(seldom[:k + 1])) for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = fluency.fit(table)
    assert model.counts.count() == len({w for _, text in rows for w in text.split()})
    assert 0 < len(model.known.words) <= 100
    asked = ["then r3 then", "then r50 then", "then r999 then", "w0 then w5 b", "w1 then w5 b"]
    asked = spark.createDataFrame(list(enumerate(asked)), table.schema)
    logs = [r.log_prob for r in fluency.score(asked, model).orderBy("doc_id").collect()]
    assert logs[0] - logs[1] == pytest.approx(math.log(57 / 10), abs=1e-3)
    assert logs[1] - logs[2] == pytest.approx(math.log(10), abs=1e-3)
    assert logs[3] > logs[4] + 1


def test_fluency_does_not_depend_on_storage(spark, monkeypatch):
    monkeypatch.setattr(fluency, "GROUP_WORDS", 2000)
    pick = random.Random(12)
    rows = [(k, " ".join(pick.choice("the cat dog sat on a mat . and ran".split()) for _ in range(pick.randint(1, 60)))) for k in range(250)]
    rows += [(1000 + k, "one text that many documents copy , word for word") for k in range(150)] + [(2000, None), (2001, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    orders = [table.repartition(1).sortWithinPartitions("doc_id"), table.repartition(7).sortWithinPartitions(F.desc("text"))]
    first, second = ({r.doc_id: r.log_prob for r in fluency.score(table, fluency.fit(docs)).collect()} for docs in orders)
    assert first == second and len(first) == len(rows)


def test_fluency_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fluency.score(none, fluency.fit(none)).collect() == []


@pytest.mark.parametrize("step", [1, 3, 12, 4096, -4096])
def test_ids_spread_over_all_parts(spark, step):
    ids = [k * step for k in range(12_000)]
    table = spark.createDataFrame([(k,) for k in ids], "id long")
    found = [r[0] for r in table.select(substring_dedup.part_column(F.col("id"), 12)).collect()]
    assert found == substring_dedup.part_of(np.array(ids), 12).tolist()
    assert max(Counter(found).values()) < 1500 and len(set(found)) == 12

"""Jobs over whole document tables: every result column, with repeated rows, very long words and empty tables.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from statframe.llm import decontamination, near_dedup, quality_rules, substring_dedup, subwords, token_counts
from statframe.llm.bpe import Vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"passage{k}" for k in range(20))
ITEM = "what is the name of the longest river in all of europe"


def _digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    words = "the river runs past old mills and small towns where people trade grain wool salt".split()
    texts = [" ".join(pick.choice(words) + str(pick.randrange(30)) for _ in range(60)) for _ in range(12)]
    texts += [texts[0], texts[1] + " end", f"{texts[2]} {PASSAGE} x", f"{texts[3]}\n{PASSAGE}", f"{texts[4]} {ITEM} ?", None, "", "short"]
    return [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)] + [(2, texts[2], "en", "web", len(texts[2]))]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    return _write(spark, rows, [(7, ITEM), (10, ITEM), (8, None)], [(k, k % 2, 0) for k in range(6)], tmp_path_factory.mktemp("tables"))


def _write(spark, documents, benchmark, labels, path):
    tables = {"documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
              "benchmark": (benchmark, "item_id long, text string"), "labels": (labels, "doc_id long, quality int, toxic int")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def _found(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_tokens(spark, folder, rows):
    tokenizers = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    sizes = [(k, len((t or "").encode()), len(coder.encode(t or "", add_special_tokens=False).ids)) for k, t, *_ in rows]
    assert _found(token_counts.document_tokens(spark, folder, limit=100)) == sorted((*r, r[2] > 100) for r in sizes)
    coder, expected = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json")), []
    for k, text, *_ in rows:
        ids = coder.encode(text or "", add_special_tokens=False).ids
        expected.append((k, len(ids), _digest(" ".join(map(str, ids))), _digest(coder.decode(ids, skip_special_tokens=False))))
    assert _found(subwords.document_round_trip(spark, folder)) == sorted(expected)


def test_very_long_words():
    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(2)
    coder, count = Tokenizer.from_file(path), token_counts.counter(Vocabulary.load(path))
    texts = ["".join(pick.choices(letters, k=size)) for size in (2049, 5000, 60_000)
             for letters in ("ab", "etaoinshrdlu", "-=", "thé漢")] + ["a" * 30_001, "-" * 30_001, "ab" * 9000 + "a"]
    counts = count(pa.array(texts))[0].to_pylist()
    assert counts == [len(coder.encode(t, add_special_tokens=False).ids) for t in texts]


def test_repeats(spark, folder, rows):
    first, cut, sets = {}, [], {}
    for k, text, *_ in rows[:-1]:
        words = WORD.findall(text or "")
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), k)
        low = [w.lower() for w in words]
        sets[k] = {tuple(low[at:at + 3]) for at in range(len(low) - 2)} or ({tuple(low)} if low else set())
    for k, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {at + j for at in range(len(words) - 12) if first[tuple(words[at:at + 13])] < k for j in range(13)}
        cut.append((k, len(words), len(gone), _digest(" ".join(w for at, w in enumerate(words) if at not in gone))))
    assert _found(substring_dedup.deduplicated_documents(spark, folder)) == sorted(cut)
    low = {k: min([k, *(j for j in sets if sets[k] and 100 * len(sets[k] & sets[j]) >= 85 * len(sets[k] | sets[j]))]) for k in sets}
    groups = near_dedup.document_groups(spark, folder)
    assert groups.columns[:4] == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r)[:4] for r in groups.collect()} == {(k, len(s), low[k], low[k] == k) for k, s in sets.items()}


def test_benchmark_passages(spark, folder, rows):
    words, expected = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall, []
    for k, text, *_ in rows:
        hit = ITEM in (text or "")
        expected.append((k, len(words((text or "").lower())), len(words(ITEM)) * hit, 2 * hit, _digest("10,7" if hit else ""), hit))
    # Rows that repeat id and text give one row.
    assert _found(decontamination.document_contamination(spark, folder)) == sorted(set(expected))


def test_whole_pipeline(spark, folder, rows):
    kept = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        kept[r.doc_id].append(r)
    judged = {r.doc_id for r in quality_rules.judge_documents(spark, folder).where("kept").collect()}
    copies, benchmark = {12, 13}, {16}
    assert set(kept) == judged - copies - benchmark and {0, 1, 2} & judged
    assert all(len(found) == 1 and found[0].n_tokens == len(found[0]["ids"]) for found in kept.values())
    if {14, 15} <= set(kept):  # the second document that holds the passage loses it
        assert kept[15][0].n_tokens < kept[14][0].n_tokens


def test_empty_tables(spark, tmp_path):
    folder = _write(spark, [], [], [], tmp_path / "none")
    for job in (token_counts.document_tokens, subwords.document_round_trip, substring_dedup.deduplicated_documents,
                near_dedup.document_groups, decontamination.document_contamination, quality_rules.judge_documents, corpus_pipeline.run):
        assert job(spark, folder).count() == 0, job

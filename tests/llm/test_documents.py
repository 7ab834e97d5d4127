"""Operators on documents, against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vulnstate.llm import decontaminate, line_dedup, packing, quality_cascade, secret_scan, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(spark, texts):
    """Documents with the given ``(doc_id, text)``; the columns are those of real ones."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def some_texts(seed=1, n=60):
    """Random texts of a small vocabulary, so that words, windows and lines repeat."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(12)] + ["É", "#", "A|B", "ß9"]
    texts = [(i, "\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(0, 14))) for _ in range(rng.randint(1, 9)))) for i in range(n)]
    return [*texts, (None, "lone text"), (900, None), (901, ""), (902, " \t\n\v\f\r "), (3, texts[3][1]), (3, texts[3][1]), (4, "other text")]


def test_measures_equal_plain_counts(spark):
    texts = some_texts()
    judged = quality_cascade.judge_documents(made_up_documents(spark, texts)).collect()
    expected = Counter()
    for doc_id, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged) == expected


def test_repetition_is_found_around_a_window_with_a_similar_hash(spark):
    # The hashes of the windows "a193556 b c" and "a983136 b c" share their upper 38 bits.
    for one, other in (("a193556", "a983136"), ("a983136", "a193556")):
        docs = made_up_documents(spark, [(1, f"{one} b c {other} b c {one} b c")])
        assert quality_cascade.judge_documents(docs).first().n_repeat_words == 6


def test_a_very_long_text_is_measured(spark):
    words = [f"{k % 977:03d}{k % 1009:04d}" for k in range(900_000)]  # no two windows are equal
    repeated = "again and again "
    df = made_up_documents(spark, [(1, " ".join(words) + " " + repeated * 2), (2, "a b c " * 300_000), (3, "x" * 5_000_000)])
    found = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality_cascade.judge_documents(df).collect()}
    assert found == {1: (900_006, 6), 2: (900_000, 900_000), 3: (1, 0)}


def test_rules_are_ordered_by_rejections_per_step(spark):
    good = " ".join(f"word{k}" for k in range(80))
    docs = made_up_documents(spark, [(1, good), (2, good + " #" * 60), (3, good + " |" * 60), (4, "short")])
    orders = [[rule.name for rule in quality_cascade.order_rules(docs, rules)] for rules in (quality_cascade.RULES, quality_cascade.RULES[::-1])]
    assert orders[0] == orders[1]
    assert orders[0][:2] == ["too_few_words", "symbols"]


def test_cascade_keeps_what_no_rule_rejects_in_any_order(spark):
    good = " ".join(f"word{k}" for k in range(80))
    docs = made_up_documents(spark, [(1, good), (2, "short"), (3, "same three words " * 40), (4, good.upper()), (5, None), (6, good + " #" * 60)])
    assert {r.doc_id for r in quality_cascade.keep_good_documents(docs).collect()} == {1}
    for rules in (quality_cascade.RULES, quality_cascade.RULES[::-1]):
        verdict = quality_cascade.first_rejection(rules, quality_cascade.measures(F.col("text"), quality_cascade.word_hashes(F.col("text"))))
        assert {r.doc_id for r in docs.where(verdict.isNull()).collect()} == {1}
    assert quality_cascade.keep_good_documents(docs.limit(0)).collect() == []


def test_passages_go_from_later_documents_and_stay_in_the_first(spark):
    passage = "\n".join(" ".join(f"p{line}x{k}" for k in range(20)) for line in range(3))
    other = " ".join(f"q{k}" for k in range(40))
    texts = [
        (1, f"start one\n{passage}\nend one"),
        (2, f"start two\n{passage}\n\nend two"),
        (3, f"{other}\nmiddle\n{passage}\nend"),
        (4, f"{passage}\n{other}\nmiddle"),
        (5, f"start one\n{passage}\nend one"),
        (5, f"start one\n{passage}\nend one"),
        (6, "start one"),
        (7, None),
        (8, ""),
    ]
    cut = line_dedup.remove_repeated_passages(made_up_documents(spark, texts))
    after = [(r.doc_id, r.text, r.lines_removed) for r in cut.orderBy("doc_id").collect()]
    assert after == [
        (1, texts[0][1], 0), (2, "start two\n\nend two", 3), (3, f"{other}\nmiddle\nend", 3), (4, "", 5), (5, "", 5), (5, "", 5),
        (6, "start one", 0), (7, None, 0), (8, "", 0),
    ]
    assert cut.columns == [*SCHEMA.replace("long", "").replace("string", "").replace(" ", "").split(","), "lines_removed"]


@pytest.mark.parametrize("seed", range(40))
def test_common_blocks_cover_all_common_lines(seed):
    rng = random.Random(seed)
    later, earlier = ([rng.randint(0, 9) for _ in range(rng.randint(0, 25))] for _ in range(2))
    found = line_dedup.common_blocks(later, [1] * len(later), earlier, 1)
    covered = {i for a, b in found for i in range(a, b)}
    assert covered == {i for i, line in enumerate(later) if line in earlier}
    for a, b in found:
        assert any(earlier[j : j + b - a] == later[a:b] for j in range(len(earlier)))


def test_fingerprint_index_is_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "fingerprints")
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(path)
    plan = simhash.near_pairs(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_are_not_broadcast(spark):
    docs = made_up_documents(spark, [(k, f"text number {k // 2}") for k in range(40)])
    groups = simhash.near_duplicate_groups(docs)
    assert len(groups.collect()) == 40
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_pairs_equal_all_comparisons(spark):
    rng = random.Random(5)
    prints = {0, 1, -1, -(1 << 63), (1 << 63) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(5):
            near = base
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                near ^= 1 << bit
            prints.add(near - (1 << 64) if near >> 63 else near)
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    for distance in (0, 1, 2, 3, 4, 5):
        found = Counter((r.a, r.b) for r in simhash.near_pairs(table, distance).collect())
        expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance}
        assert found == Counter(expected)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    base = [f"word{k}" for k in range(400)]
    near = [*base[:399], "changed"]
    texts = [(5, " ".join(base)), (2, " ".join(near)), (9, " ".join(base)), (9, " ".join(base)), (1, "something else"), (7, None), (8, " "), (None, "x y z")]
    docs = made_up_documents(spark, texts)
    linked = (simhash.fingerprint(" ".join(base)) ^ simhash.fingerprint(" ".join(near))) & ((1 << 64) - 1)
    assert linked.bit_count() <= 3
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {5: 2, 2: 2, 9: 2, 1: 1, 7: 7, 8: 7, None: None}
    assert sorted(str(r.doc_id) for r in simhash.keep_one_of_each_group(docs).collect()) == ["1", "2", "7", "None"]
    assert simhash.keep_one_of_each_group(docs.limit(0)).collect() == []


def test_contamination_equals_window_lookup(spark):
    rng = random.Random(3)
    vocabulary = ["aa", "BB", "c9", "é", "É", "dd"]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 3, 5, 8])))) for k in range(8)] + [(8, None), (9, "aa bb, c9")]
    texts = [(k, ", ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for k in range(50)] + [(60, None), (61, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 3) if own else 0):
            windows[tuple(own[at : at + 4])].add(item)
    expected = {}
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected[doc_id] = (len(own), len(hit), len(found), digest, bool(hit))
    report = decontaminate.contamination_report(made_up_documents(spark, texts), benchmark, window=4)
    assert {r.doc_id: tuple(r)[1:] for r in report.collect()} == expected
    docs = made_up_documents(spark, texts)
    whole = {r.doc_id: r[decontaminate.HITS_COLUMN] for r in decontaminate.benchmark_hits(docs, benchmark, window=4).collect()}
    blocks = {r.doc_id: r[decontaminate.HITS_COLUMN] for r in decontaminate.benchmark_hits(docs, benchmark, window=4, block_chars=40).collect()}
    assert {k: (h.n_words, h.spans, sorted(h["items"])) for k, h in blocks.items()} == {k: (h.n_words, h.spans, sorted(h["items"])) for k, h in whole.items()}


def test_benchmark_passages_are_cut_and_covered_documents_dropped(spark):
    item = " ".join(f"q{k}" for k in range(12))
    clean = " ".join(f"w{k}" for k in range(40))
    docs = made_up_documents(spark, [(1, f"{clean}. {item.upper()}! {clean}"), (2, item), (3, clean), (4, None), (5, "")])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate.remove_benchmark_passages(docs, benchmark).collect()}
    assert kept == {1: f"{clean}. ! {clean}", 3: clean, 4: None, 5: ""}
    none = decontaminate.remove_benchmark_passages(docs, benchmark.limit(0))
    assert none.count() == 5 and none.columns == docs.columns


def test_tokens_equal_the_vocabulary_owners_library():
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["", "Hello  world's\n\n end ", "a<|endoftext|>  b", "é ß 中文 ½²  123abc", "  \t\n", "don't!!  x"]:
        assert packing.encode(text).tolist() == [*model.encode(text, add_special_tokens=False).ids, 0]


def test_packed_pieces_rebuild_every_document(spark):
    rng = random.Random(2)
    texts = [(k, " ".join(f"t{rng.randint(0, 99)}" for _ in range(rng.choice([0, 1, 5, 40, 700])))) for k in range(40)] + [(50, None), (1, "again"), (None, "x")]
    pieces = packing.pack(made_up_documents(spark, texts), with_ids=True)
    rows = pieces.collect()
    total = sum(len(packing.encode(t)) for _, t in texts)
    assert sum(r.length for r in rows) == total
    assert Counter(r.doc_tokens for r in rows if r.start == 0) == Counter(len(packing.encode(t)) for _, t in texts)
    single = {i: t for i, t in texts if i not in (1, None)}
    for doc_id, text in single.items():
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == doc_id)
        assert np.concatenate([ids for _, ids in own]).tolist() == packing.encode(text).tolist()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    packed = packing.sequences(pieces).collect()
    assert {len(r.input_ids) for r in packed} == {1024}
    assert packing.pack(made_up_documents(spark, texts).limit(0)).collect() == []


def test_secrets_are_found_by_form_and_by_entropy():
    # All credentials here are made up for the test.
    cases = {
        None: [],
        "": [],
        "API_KEY: 'abcd1234efgh'": ["assign"],
        "token = short": [],
        "paſſword=abcdefghij": [],
        "id AKIA" + "A1B2C3D4E5F6": ["access"],
        "id AKIASHORT": [],
        "sum " + "0123456789abcdef" * 2: ["hex"],
        "key material Zx8Qw3Lp0Vn7Rt5Ky2Hb9Mc4 end": ["entropy"],
        "run 123e4567-e89b-12d3-a456-426614174000 done": [],
        "see docs/release-notes/version-12/changes-in-parser": [],
        "z" * 5000 + "1": [],
        "-" * 3000 + "1a": [],
    }
    allowed = [re.compile(p) for p in secret_scan.ALLOWED]
    for text, kinds in cases.items():
        found = secret_scan.find_secrets(text, allowed)
        assert [k for *_, k in found] == kinds, text


def test_what_stands_beside_a_secret_told_by_form_is_scanned():
    # All credentials here are made up for the test.
    digest, token, other = "0123456789abcdef" * 2, "Zx8Qw3Lp0Vn7Rt5Ky2Hb9Mc4Sd6Fg1Jk3Tu8Wq5E", "Hb9Mc4Zx8Qw3Lp0Vn7Rt5Ky2"
    text = f"see /download/{digest}/{token} and {other}/{digest}/x/{digest}/{token}"
    allowed = [re.compile(p) for p in secret_scan.ALLOWED]
    found = [(text[a:b].strip("/"), kind) for a, b, kind in secret_scan.find_secrets(text, allowed)]
    assert found == [(digest, "hex"), (token, "entropy"), (other, "entropy"), (digest, "hex"), (digest, "hex"), (token, "entropy")]


def test_random_letters_are_found_and_words_are_not():
    # All credentials here are made up for the test.
    allowed = [re.compile(p) for p in secret_scan.ALLOWED]
    for secret in ("xKqZvRtPwLmNsBdFgHjY", "qzxkvjwpbnmtrghsdfly", "QZXKVJWPBNMTRGHSDFLY", "kRw/TbXe+NqLzVuPyGmCaHdJs"):
        assert secret_scan.find_secrets(f"my {secret} end", allowed) == [(3, 3 + len(secret), "entropy")], secret
    for name in (
        "getHttpStatusFromResponse", "columnNameOfCorruptRecord", "FlatMapGroupsInPandas", "listRuntimeSQLConfigs", "StackOverflowException",
        "Kraftfahrzeughaftpflichtversicherung", "UNCOPYRIGHTABLEPHLEGM", "src/main/java/JdbcUtils/QueryPlanner", "-" * 40, "12345678901234567890", "a-B/" * 5000,
    ):
        assert secret_scan.find_secrets(f"my {name} end", allowed) == [], name


def test_running_entropy_equals_entropy_of_each_window():
    rng = random.Random(4)
    text = "".join(rng.choices("aaabcdefgh0123", k=300))
    for bits in (2.0, 2.8, 3.1):
        covered = {i for a, b in secret_scan.high_entropy_runs(text, 16, bits) for i in range(a, b)}
        expected = set()
        for at in range(len(text) - 15):
            shares = np.array(list(Counter(text[at : at + 16]).values())) / 16
            if -(shares * np.log2(shares)).sum() >= bits - 1e-10:
                expected |= set(range(at, at + 16))
        assert covered == expected


def test_many_equal_lines_are_aligned_quickly():
    passage = [100 + k for k in range(40)]
    began = time.perf_counter()
    later = [7] * 100_000 + passage + [7] * 100_000
    assert line_dedup.common_blocks(later, [1] * len(later), [7, *passage, 8], 30) == [(99_999, 100_040)]
    blocks = line_dedup.common_blocks(later, [1] * len(later), [7] * 45 + passage, 30)
    assert sum(b - a for a, b in blocks) >= len(later) - 90
    assert time.perf_counter() - began < 20


def test_many_equal_words_are_searched_quickly():
    automaton = decontaminate.SuffixAutomaton([(1, [b"a"] * 4_000)])
    began = time.perf_counter()
    assert automaton.hits([b"a"] * 200_000) == ([{"start": 0, "end": 200_000}], {1})
    assert time.perf_counter() - began < 10


def test_columns_with_the_names_of_new_ones_do_no_harm(spark):
    passage = "\n".join(" ".join(f"p{line}x{k}" for k in range(20)) for line in range(3))
    docs = made_up_documents(spark, [(1, passage), (2, f"own start\n{passage}")]).withColumns({"hits": F.lit(1), "lines_removed": F.lit(5)})
    cut = line_dedup.remove_repeated_passages(docs)
    assert {r.doc_id: (r.text, r.hits, r.lines_removed) for r in cut.collect()} == {1: (passage, 1, 0), 2: ("own start", 1, 3)}
    benchmark = spark.createDataFrame([(1, " ".join(f"p0x{k}" for k in range(12)))], "item_id long, text string")
    clean = decontaminate.remove_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 2

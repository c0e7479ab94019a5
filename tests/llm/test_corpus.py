"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import string
import time
import zlib

import numpy as np
import pytest

from ledgerlens.llm import exact_dedup, mixing, near_dup, packing, pii, quality, secrets, token_files, toxicity, url_lists
from ledgerlens.llm.range_coder import decode_blocks, encode_blocks

SCHEMA = "doc_id long, text string, source string, keep_id string"  # the last clashes with a result's name
WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS)
ROWS = [
    (1, LONG, "a", "x"),
    (2, LONG.replace("w30", "other"), "a", None),
    (3, LONG, None, "x"),
    (4, None, "b", "x"),
    (5, "", "b", "x"),
    (6, "two words", "b", "x"),
    (7, "Two  WORDS", "c", "x"),
    (8, " ".join(f"v{i % 7000}" for i in range(20_000)), "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_secrets_of_known_forms_and_random_ones(spark):
    # Invented credentials.
    texts = ['token = "abcdef123"', "x kD93jfLq0ZpX7vBn2MwTyR5c y", "3f2504e0-4f89-11d3-9a0c-0305e82c3301", None, ""]
    found = secrets.with_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kinds = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert kinds == {0: [("assign", 0, 18)], 1: [("entropy", 2, 26)], 2: [], 3: [], 4: []}


def test_random_keys_of_every_alphabet_are_found():
    # Keys made up at random for the test.
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    rng = random.Random(7)
    for alphabet in (digits + "abcdef", lower, upper, upper + "234567", lower + digits, lower + upper, lower + upper + digits):
        for length in (16, 20, 32):
            keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
            assert sum(bool(secrets.secret_spans(f"see {key} there")) for key in keys) >= 270, (alphabet, length)


def test_long_words_names_and_numbers_are_no_secrets():
    text = (
        "Internationalization of Donaudampfschifffahrtsgesellschaft, anticonstitutionnellement; otorrinolaringologia "
        "/usr/share/locale/2023/05/my-file-v2-final-draft getUserNameFromRequest 4086777956532909 4086777956532909e"
    )
    assert secrets.secret_spans(text) == []
    # Would take hours if a row of separators could match in several ways.
    assert secrets.secret_spans("-=" * 500 + "a1B") == []


def test_context_finds_identifiers_of_unknown_form(spark):
    # Invented addresses; the last is written in a way that no form matches.
    rows = [(i, f"please mail user{i}@mail.example today") for i in range(12)] + [(99, "please mail bob[at]mail.example today"), (100, None)]
    found = pii.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    kinds = {r.doc_id: [s.kind for s in r.personal] for r in found.collect()}
    assert kinds[0] == ["email"] and kinds[99] == ["context_email"] and kinds[100] == []


def test_context_finds_numbers_written_in_groups(spark):
    # Invented numbers; only those with a plus sign have a known form.
    local = ["(030) 123 45 67", "0049 171 234 568", "030 / 12 34 56", "0171.234.567"]
    rows = [(i, f"my phone number +49 171 55501{i} is new") for i in range(10, 50)]
    rows += [(100 + i, f"my phone number {number} is new") for i, number in enumerate(local)]
    found = pii.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100")
    values = {r.doc_id: [(s.kind, s.value) for s in r.personal] for r in found.collect()}
    assert values == {100 + i: [("context_phone", number)] for i, number in enumerate(local)}


def test_numbers_side_by_side_stay_apart():
    # Invented numbers.
    text = "7536784127813050 4845168114407320, 0171 234 567 10.0.0.1 in 2023. 15 of 12"
    values = [text[s:e] for s, e in pii.unknown_spans(text, pii.form_spans(text))]
    assert values == ["7536784127813050", "4845168114407320", "0171 234 567", "2023"]


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 65536, 5000), np.zeros(1001, int), np.array([65535]), rng.integers(0, 3, 3000)):
        blocks = encode_blocks(ids.astype(np.uint32), 1000)
        assert (decode_blocks([b"".join(blocks)])[0] == ids).all()
    damaged = bytearray(blocks[0])
    damaged[40] ^= 255
    with pytest.raises(ValueError):
        decode_blocks([bytes(damaged)])


def test_range_coder_is_fast_and_uses_the_frequency_of_every_id():
    ids = np.random.default_rng(4).integers(0, 16, 1_000_000).astype(np.uint32)  # 4 bits each, in no order
    start = time.process_time()
    data = b"".join(encode_blocks(ids))
    assert (decode_blocks([data])[0] == ids).all()
    assert time.process_time() - start < 1.5
    assert len(data) * 8 < 4.5 * len(ids)


def test_range_coder_reads_runs_that_were_joined():
    runs = [np.arange(3000) % 7, np.full(10, 65535), np.arange(50)]
    data = b"".join(block for ids in runs for block in encode_blocks(ids, 100))
    first, none = decode_blocks([data, b""])
    assert first.tolist() == np.concatenate(runs).tolist() and len(none) == 0


def test_token_files_hold_every_id_in_order(spark, docs, vocabulary, new_folder):
    from tokenizers import Tokenizer

    tokenizer, at = Tokenizer.from_file(vocabulary), 0
    path = os.path.join(new_folder("tokens"), "files")
    token_files.write_tokens(docs, path, vocabulary)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    for doc_id, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].ids) == (at, ids)
        at += len(ids)


def test_exact_copies_keep_the_largest_id(spark, docs, empty):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect()}
    assert got[1] == (3, 2, False) and got[3] == (3, 2, True)
    assert got[4] == (5, 2, False) and got[5] == (5, 2, True) and got[6] == (6, 1, True)
    twice = spark.createDataFrame([(1, "t", "a", "x"), (1, "t", "a", "x"), (None, "t", "a", "x")], SCHEMA)
    assert sorted(r.kept for r in exact_dedup.exact_copies(twice).collect()) == [False, False, True]
    assert exact_dedup.drop_exact_copies(twice).count() == 1
    assert exact_dedup.exact_copies(empty).count() == 0


def test_index_of_exact_copies_needs_keys_and_digests_only(spark):
    # Made-up keys and digests: two texts share the key 7.
    rows = [(1, 7, "a"), (2, 7, "a"), (3, 7, "b"), (None, -7, "a"), (4, 9, "c"), (4, 9, "c")]
    index = exact_dedup.build_index(spark.createDataFrame(rows, "doc_id long, key long, text_sha256 string"), capacity=1)
    got = {(r.key, r.chain, r.text_sha256): (r.keep_id, r.group_size) for r in index.collect()}
    assert got == {(7, 0, "a"): (2, 2), (7, 1, "b"): (3, 1), (-7, 0, "a"): (None, 1), (9, 0, "c"): (4, 2)}


def test_dropping_exact_copies_shuffles_whole_rows_once(spark):
    rows = [*ROWS, *ROWS[:3]]
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, SCHEMA))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert plan.count("Exchange hashpartitioning") == 2  # one for the rows, one for the index
    last = {text or "": max(r[0] for r in ROWS if (r[1] or "") == (text or "")) for _, text, *_ in ROWS}
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == sorted(last.items())


def test_directory_splits_overfull_buckets_only():
    assert exact_dedup.directory({0: 5, 1: 5, 7: 1}, 3, 6) == [(0, 3), (1, 3), (2, 2), (4, 1)]


def test_mix_meets_targets_and_repeats(docs, empty):
    rows = mixing.taken_words(docs, block_words=16).collect()
    assert len(rows) == len(ROWS) and all(r.taken <= 3 * r.size for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    assert sorted(rows) == sorted(mixing.taken_words(docs, block_words=16).collect())
    assert mixing.taken_words(empty).count() == 0


def test_mixed_documents_stand_in_the_order_of_the_mix(spark):
    rows = [(i, f"word{i} " * 8, "abc"[i % 3], "x") for i in range(600)]
    mix = [(r.source, r.doc_id) for r in mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), block_words=16).collect()]
    for source in "abc":
        share = sum(s == source for s, _ in mix) / len(mix)
        for at in range(0, len(mix) - 100, 100):
            assert abs(sum(s == source for s, _ in mix[at : at + 100]) / 100 - share) < 0.1
    assert all(a != b for a, b in zip(mix, mix[1:]))


def test_mixed_texts_end_where_the_target_is_met(spark):
    texts = {1: " ".join(f"a{i}" for i in range(1000)), 2: "b\n " * 700, 3: "c " * 900}
    docs = spark.createDataFrame([(i, text, "abc"[i - 1], "x") for i, text in texts.items()], SCHEMA)
    target = {r.doc_id: round(r.target) for r in mixing.taken_words(docs, block_words=16).collect()}
    taken = dict.fromkeys(texts, 0)
    for r in mixing.mix_documents(docs, block_words=16).collect():
        assert texts[r.doc_id].startswith(r.text)
        taken[r.doc_id] += len(r.text.split())
    assert taken == target


def test_packing_places_every_token_once():
    lengths = np.array([5000, 1, 700, 2048, 900, 900, 33, 1500])
    pieces = packing.pack(lengths, 2048)
    for doc, length in enumerate(lengths):
        own = sorted((start, n) for d, start, n, _, _ in pieces if d == doc)
        assert [s for s, _ in own] == list(np.cumsum([0] + [n for _, n in own[:-1]])) and sum(n for _, n in own) == length
    sequences = {}
    for _, _, n, sequence, offset in pieces:
        sequences.setdefault(sequence, []).append((offset, n))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == list(np.cumsum([0] + [n for _, n in sorted(parts)[:-1]]))
        assert sum(n for _, n in parts) <= 2048
    assert len(sequences) == -(-lengths.sum() // 2048)


def test_packed_ids_match_their_checksums(docs, vocabulary):
    rows = packing.packed(docs, vocabulary).collect()
    assert {r.doc_id for r in rows} == {r[0] for r in ROWS}
    assert all(zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 and len(r.ids) == r.length for r in rows)


def test_quality_measures_and_verdict(spark, docs, empty):
    repeated = "a b c d e f " * 3
    rows = [(1, repeated, None, None), (2, None, None, None), (3, "one two\none two\n\n# x", None, None)]
    got = {r.doc_id: r for r in quality.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].kept) == (18, 18, False)
    assert (got[2].n_words, got[2].failed) == (0, ["length"])
    assert (got[3].n_dup_lines, got[3].n_symbols, got[3].word_chars) == (1, 1, 14)
    clashing = docs.selectExpr("*", "'x' AS kept", "7 AS n_words", "source AS _doc", "'x' AS copy")
    good = quality.good_documents(clashing)
    assert good.columns == clashing.columns and {(r.kept, r.n_words) for r in good.collect()} == {("x", 7)}
    assert {r.kept for r in quality.judged(clashing).collect()} == {True, False}
    assert mixing.mix_documents(clashing).columns == clashing.columns
    assert quality.judged(docs).where("kept").select("doc_id").count() < len(ROWS) and quality.judged(empty).count() == 0


def test_toxicity_is_learned_from_document_labels(spark):
    # Invented texts; "grubble" stands for an insult.
    text = "The sun is up{}. People walk by{}. All is well."
    rows = [(i, text.format(f" {i % 7}x", " you grubble" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train = table.where("doc_id < 300")
    model = toxicity.fit(table.drop("toxic"), train.select("doc_id", "toxic"))
    for r in toxicity.with_toxicity(table, model).where("doc_id >= 300").collect():
        assert (r.score >= 0.3) == bool(r.toxic)
        assert [r.text[s.start : s.end].strip() for s in r.offending] == ["People walk by you grubble"] * r.toxic
    assert toxicity.fit(table.drop("toxic"), train.select("doc_id", "toxic").where("false")).score([]) == 0


def test_near_duplicates_match_brute_force(spark, docs, empty):
    rng = np.random.default_rng(5)
    base = [f"b{i}" for i in range(120)]
    rows = list(ROWS)
    for i in range(60):  # copies of one text with more and more words changed
        words = list(base)
        for at in rng.integers(0, 120, i // 6):
            words[at] = f"n{i}-{at}"
        rows.append((100 + i, " ".join(words), "a", "x"))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {d: d for d in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_dup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), group[d]) for d in sets}
    assert near_dup.near_duplicates(empty).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    other = " ".join(f"o{i}" for i in range(80))
    rows = [(None, LONG, "a", "x"), (5, LONG + " end", "a", "x"), (9, other, "a", "x"), (9, "no copy of anything else", "a", "x"), (7, other + " end", "a", "x")]
    got = near_dup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (0, 56, 5, False), (5, 57, 5, True), (7, 77, 7, True), (9, 1, 9, True), (9, 76, 7, False)
    ]


def test_a_signature_holds_the_least_hash_of_the_whole_set():
    found = near_dup.shingles(" ".join(f"v{i % 700}" for i in range(2000)))
    assert len(found) == 700 and (found[1:] > found[:-1]).all()
    assert [len(near_dup.shingles(t)) for t in (None, " ", "one", "a a a a a a a")] == [0, 0, 1, 1]
    for least, factor, shift in zip(near_dup.signature(found), near_dup._FACTORS, near_dup._SHIFTS):
        assert least == min((int(h) * int(factor) + int(shift)) % 2**64 for h in found) >> 33


def test_near_duplicates_without_ids_and_in_repeated_rows(spark):
    changed, respaced = LONG.replace("w59", "end"), LONG.replace(" ", "  ")
    rows = [(None, LONG), (None, changed), (None, LONG), (None, "alone"), (3, respaced), (3, respaced), (3, None), (3, "alone too")]
    got = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in got) == [
        (0, 1, 0, True), (0, 56, 3, False), (0, 56, 3, False), (0, 56, 3, False),
        (3, 0, 3, True), (3, 1, 3, True), (3, 56, 3, True), (3, 56, 3, True),
    ]


def test_only_texts_with_shared_coordinates_are_split_again(spark, docs, monkeypatch):
    plans, saved = {}, near_dup.saved

    def recorded(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return saved(df, name)

    monkeypatch.setattr(near_dup, "saved", recorded)
    near_dup.near_duplicates(docs)
    python = [line for line in plans["sets"].splitlines() if "ArrowEvalPython" in line]
    assert len(python) == 1 and plans["sets"].index("ArrowEvalPython") < plans["sets"].index("Join")


def test_captures_are_judged_by_the_list_of_their_time(spark):
    entries = [("bad.example", "block", 10), ("bad.example", "clear", 20), ("ok.bad.example", "clear", 5), (None, "block", 1)]
    captures = [("http://www.BAD.example/x", 9), ("http://www.bad.example:80/", 10), ("http://bad.example", 20), ("https://ok.bad.example/", 12), (None, 12), ("nonsense", 12), ("http://bad.example", None)]
    got = url_lists.judged_captures(
        spark.createDataFrame(captures, "url string, fetched_at int"),
        spark.createDataFrame(entries, "domain string, action string, listed_at int"),
    )
    assert sorted(((r.url or "", r.fetched_at or 0) for r in got.where("blocked").collect())) == [("http://www.bad.example:80/", 10)]
    assert got.count() == len(captures)


def test_words_have_the_ids_of_whole_texts(vocabulary):
    from tokenizers import Tokenizer

    from ledgerlens.llm.word_tokens import WordTokenizer

    rng = random.Random(1)
    texts = ["".join(rng.choices("aBs'tl9-. \n\x1cé…Σd", k=rng.randint(0, 40))) for _ in range(2000)] + ["IT'S 42 o'clock--'s", "'re're'LL", None]
    texts += ["a<|endoftext|>b It's", "<|ENDOFTEXT|> é<|ENDOFTEXT|>", "<|startoftext|>", "\x7f\x01a é\u00a0b\u2003c K\u212a J\u030c e\u0301"]
    texts += [f"a{chr(c)}b {chr(c)}'S {chr(c)}" for c in range(1, 0x250)]
    whole, words = Tokenizer.from_file(vocabulary), WordTokenizer(vocabulary, max_words=500)
    for at in range(0, len(texts), 100):
        ids, lengths = words.encode(texts[at : at + 100])
        expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts[at : at + 100]]
        assert ids.tolist() == sum(expected, []) and lengths.tolist() == [len(e) for e in expected]


def test_long_texts_are_scanned_in_one_go():
    # Invented numbers and keys; each of these took minutes when every start was tried.
    rng = random.Random(2)
    long_ones = ["0" * 5000 + ".1.1.1", "1" * 10**6, "a" * 10**6 + " x@b.example", "(" * 10**6, "@" * 10**6]
    assert [[k for k, *_ in pii.form_spans(t)] for t in long_ones] == [["ip"], [], ["email"], [], []]
    assert all(len(pii.unknown_spans(t, pii.form_spans(t))) < 2 for t in long_ones)
    keys = " ".join(f"token={rng.getrandbits(128):032x}" for _ in range(50_000))
    assert len([k for k, *_ in secrets.secret_spans(keys) if k == "assign"]) == 50_000


def test_forms_match_their_plain_patterns():
    # Random texts out of the characters that the forms are made of.
    rng = random.Random(3)
    mail, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@%-0 2", k=rng.randint(0, 24)))
        expected = [("email", *m.span()) for m in mail.finditer(text)]
        expected += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in pii.form_spans(text) if s[0] in ("email", "ip")] == sorted(expected, key=lambda s: s[1])

"""Corpus operators over small made-up tables: nulls, empty and long texts, ties, repeated rows."""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rankmart.llm import (decontaminate, hilbert, huffman, language, minhash, packing, pseudonyms, rotation_codes,
                          secret_scan, tokens, warc)
from rankmart.llm.graph import stored, temporary_tables, without_rows
from rankmart.session import scratch_folder

ENGLISH = "the river runs past the old mill and the children watch the water turn the wheel"
GERMAN = "der fluss fliesst an der alten muehle vorbei und die kinder sehen dem wasser zu"
TEXTS = [ENGLISH, ENGLISH, GERMAN, None, "", " \t\n", "word", "...", f"{ENGLISH} " * 3000, "Élan vital, Ça va!",
         "two words", ENGLISH + " slowly"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, score int"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else "de" if text == GERMAN else "en", None if i % 3 == 0 else "s", None, "x", i)
            for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(vocabulary, text, end):
    tokenizer = Tokenizer.from_file(vocabulary)
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "a<|endoftext|>b <|STARTOFTEXT|>", "<| end", "<|startoftext|>", "x\x1cy z"])
def test_control_tokens_inside_texts(vocabulary, text):
    expected = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokens.WordTokenizer(vocabulary).ids(text), "<u4").tolist() == expected


def test_a_word_is_remembered_in_one_spelling(vocabulary):
    tokenizer = tokens.WordTokenizer(vocabulary)
    text = "Harbour harbour HARBOUR"
    assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == \
        Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert list(tokenizer) == ["harbour"]


def test_coded_ids_round_trip(spark, docs, empty, vocabulary):
    found = {r.doc_id: r for r in huffman.round_trip(spark, docs, vocabulary, end_id=1).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = _ids(vocabulary, text, 1)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert huffman.round_trip(spark, empty, vocabulary, end_id=1).count() == 0


@pytest.mark.parametrize("n, symbols", [(1, 1), (64, 2), (65, 3), (200_001, 40_000)])
def test_blocks_decode_to_what_was_coded(n, symbols):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), symbols).astype(np.uint32) - 1
    counts = np.bincount(ids)
    book = huffman.Codebook.from_counts(np.flatnonzero(counts), counts[counts > 0])
    assert book.lengths.max() <= huffman.MAX_BITS
    assert (huffman.decode_block(huffman.encode_block(ids, *book.encoder()), n, *book.decoder()) == ids).all()


def test_pseudonyms_keep_format_and_can_be_undone(docs, empty):
    for kind, value in [("email", "ab.c9@x.org"), ("card", "4111-1111-1111-1111"), ("phone", "+1 (988) 555-2485"),
                        ("ip", "42.144.35.254"), ("ssn", "123-45-6789"), ("date", "2020-02-29"),
                        ("date", "31/12/1999"), ("date", "12/31/1999")]:
        new = pseudonyms.pseudonym(kind, value, b"key")
        assert new != value and pseudonyms.FOUND.fullmatch(new).lastgroup == kind
        assert pseudonyms.pseudonym(kind, new, b"key", reverse=True) == value
    assert sorted(pseudonyms.permute(i, 100, b"key", "x") for i in range(100)) == list(range(100))
    assert pseudonyms.pseudonymise("4111111111111112 or 999.1.1.1 or 2020-13-01", b"k")[1] == []  # none is valid
    out = pseudonyms.replace_personal_data(docs, b"key")
    assert out.columns == [*docs.columns, "personal_data"]
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(TEXTS))
    assert pseudonyms.replace_personal_data(empty, b"key").count() == 0


@pytest.mark.parametrize("kind, value", [
    # Published examples of each format, nobody's own numbers.
    ("phone", "+49 30 1234567"), ("phone", "+33 1.23.45.67.89"), ("phone", "+34612345678"), ("phone", "+44 (0)20 7946 0958"),
    ("phone", "+19885552485"), ("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB29NWBK60161331926819"),
    ("card", "3782 822463 10005")])
def test_international_formats(kind, value):
    text, found = pseudonyms.pseudonymise(f"so {value} 2020-02-29 BIC", b"key")
    assert [(k, start, end) for k, start, end in found] == [(kind, 3, 3 + len(value)), ("date", 4 + len(value), 14 + len(value))]
    new = text[3:3 + len(value)]
    group = pseudonyms.FOUND.fullmatch(new).lastgroup
    assert new != value and pseudonyms.pseudonym(group, new, b"key", reverse=True) == value


@pytest.mark.parametrize("value", ["jürgen.müller@firma.de", "josé@example.org", "Øyvind+1@example.no", "иван@example.org",
                                   "jose\u0301@example.org", "info@müller.example"])
def test_names_with_any_letters_are_hidden_whole(value):
    # Made-up addresses.
    text, found = pseudonyms.pseudonymise(f"an {value}, bitte", b"key")
    assert found == [("email", 3, 3 + len(value))]
    new = text[3:-7]
    name, old = new.partition("@")[0], value.partition("@")[0]
    assert sum(a == b for a, b in zip(name, old) if a.isalpha()) <= 2
    assert pseudonyms.pseudonym("email", new, b"key", reverse=True) == value


def test_hilbert_neighbours_and_shards(spark, docs, empty):
    for columns, bits in ((2, 3), (3, 2)):
        cells = {r.curve: r.cell for r in hilbert.curve_cells(spark, columns, bits).collect()}
        assert sorted(cells) == list(range(1 << (columns * bits)))
        axes = [[cells[i] >> bits * c & (1 << bits) - 1 for c in range(columns)] for i in range(len(cells))]
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(axes, axes[1:]))
    dimensions = {"source": hilbert.text_rank(F.col("source")), "size": F.length("text")}
    rows = hilbert.hilbert_shards(docs.union(docs), dimensions, 5, ["doc_id"]).collect()
    slots = [sorted(r.slot for r in rows if r.shard == shard) for shard in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and sorted(map(len, slots)) == [4, 5, 5, 5, 5]
    assert hilbert.hilbert_shards(empty, dimensions, 5, ["doc_id"]).count() == 0


def test_languages(spark, docs, empty):
    model = language.train(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert found[2][0] == "de" and found[0][0] == found[8][0] == "en"
    assert all(found[i] == ("und", 0.0) for i in (3, 4, 5, 7))
    assert all(0 <= score <= 1 for _, score in found.values())
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}


def test_training_texts_are_bounded(spark, monkeypatch):
    rows = [(None if i % 2 else 7, f"{ENGLISH} {i if i % 3 else 0}", "en") for i in range(3000)] + [(1, GERMAN, "de")] * 50
    seen = []
    monkeypatch.setattr(language, "fit", lambda features, languages: seen.extend(languages))
    language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=20)
    assert sorted(seen) == ["de"] + ["en"] * 20


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("lang IS NOT NULL")
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 5 = 0")
    found = language.identify(docs.filter(held_out), language.train(docs.filter(~held_out)))
    assert found.agg(F.avg(F.expr("CAST(lang = lang_pred AS INT)"))).first()[0] > 0.97


def test_vectors_match_brute_force(spark):
    random = np.random.default_rng(3)
    centers = random.standard_normal((30, 16))
    vectors = np.vstack([np.repeat(centers, 8, axis=0) + 0.16 * random.standard_normal((240, 16)), centers[:2], centers[:2]])
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in rotation_codes.near_vectors(table).collect()}
    assert near.sum() > 500 and [found[i].n_links for i in range(len(unit))] == near.sum(axis=1).tolist()
    low = rotation_codes._chain(*np.nonzero(near), len(unit))
    assert [found[i].component_id for i in range(len(unit))] == low.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1005))
    assert rotation_codes.near_vectors(table.limit(0)).count() == 0


def test_benchmark_items_with_other_values(spark, empty):
    ask = "A train leaves with {} at noon and travels {} km in {} hours while {} waits at home for news"
    items = spark.createDataFrame([(1, ask.format("Ann", 120, 3, "Ann")), (2, None), (3, "too short")], "item_id long, text string")
    texts = [f"{ENGLISH}. " + ask.format("Ann", 120, 3, "Ann"), ask.format("Bob", 90, 2, "Bob") + f" {ENGLISH}",
             ask.format("Bob", 90, 2, "Eve"), ENGLISH, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed_slots) for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {(0, 1, 0), (1, 1, 4)}  # in the third, one name stands for two people
    assert decontaminate.contaminated(empty, items).count() == 0


def _leaks(spark, items, texts):
    """(document, item) of each leak; both are numbered from 0."""
    found = decontaminate.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_each_alignment_is_judged_by_its_own_slots(spark):
    item = ("In the spring our neighbour John Smith planted a long row of trees and later "
            "the same John Smith sold all of the fruit to a baker in town")
    quote = "In the spring our neighbour John Smith planted a long row of trees and later the same"
    texts = [item.replace("planted", "quickly planted").replace("sold", "then sold"),
             item.replace("the same John", "the same old John"),
             f"{quote} Mary came by with 3 friends",
             f"They say our neighbour Eve Miller planted a long row of beans. {item}"]
    assert _leaks(spark, [item], texts) == {(i, 0) for i in range(4)}


def test_items_with_equal_templates_are_told_apart(spark):
    ask = "She carries home {} apples and {} pears in a basket and asks how much fruit there is"
    items = [ask.format(3, 3), ask.format(3, 4)]
    assert _leaks(spark, items, [*items, " ".join(items)]) == {(0, 0), (1, 1), (2, 0), (2, 1)}


def test_ordinary_phrases_are_no_leaks(spark):
    phrase = "choose the best answer from the options given below"
    own = ["".join(chr(97 + (i * (k + 1) + 7 * k) % 26) for k in range(6)) + chr(97 + i // 26) for i in range(180)]
    items = [f"{' '.join(own[6 * i:6 * i + 3])} {phrase} {' '.join(own[6 * i + 3:6 * i + 6])}" for i in range(30)] + [phrase]
    texts = [f"Please {phrase} and wait {i}" for i in range(5)] + [f"so {items[4]} it is"]
    assert _leaks(spark, items[:-1], texts) == {(5, 4)}
    assert {item for _, item in _leaks(spark, items, texts[:5])} == {30}


def test_short_items_are_found_at_any_place(spark):
    items = ["What is the capital of France?", "Who wrote the first book about the moon?",
             "Who wrote the very first book about the moon?", "Is John Smith 30?"]
    texts = [f"{'so ' * shift}{before}{item} {ENGLISH}" for item in items for shift in range(4)
             for before in ("", "Question: ", 'they ask "')]
    expected = {(i, i // 12) for i in range(len(texts))}
    assert _leaks(spark, items, [*texts, "What is the colour of France?", "Is Eve Miller 40?"]) == expected


def test_near_duplicates_match_brute_force(spark, docs, empty):
    random = np.random.default_rng(5)
    texts = list(TEXTS)
    for base in range(12):
        words = [f"w{random.integers(0, 4000)}" for _ in range(60)]
        for _ in range(8):  # copies of copies, so that links form chains
            words[random.integers(0, 60)] = f"x{random.integers(0, 4000)}"
            texts.append(" ".join(words))
    base = [f"w{random.integers(0, 4000)}" for _ in range(90)]
    for _ in range(120):  # one page with many edits: most copies are near the limit, on both sides of it
        words = list(base)
        for at in random.integers(0, 90, random.integers(2, 16)):
            words[at] = f"x{random.integers(0, 9)}"
        texts.append(" ".join(words))
    sets = [set(minhash.shingle_set(text, 2).tolist()) for text in texts]
    low = list(range(len(texts)))
    for _ in range(12):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in minhash.near_duplicates(table, words=2).collect()}
    assert [found[i].component_id for i in range(len(texts))] == low
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert minhash.near_duplicates(empty).count() == 0


def test_many_alike_pages_make_few_candidates(spark, monkeypatch):
    random, counted = np.random.default_rng(8), []
    base = [f"w{random.integers(0, 4000)}" for _ in range(300)]
    texts = []
    for _ in range(1200):  # of any two, few are near, though all are near the same page
        words = list(base)
        for at in random.integers(0, 300, random.integers(8, 25)):
            words[at] = f"x{random.integers(0, 4000)}"
        texts.append(" ".join(words))
    find = minhash._by_differences

    def spy(*args):
        pairs = stored(find(*args), "pairs")
        counted.append(pairs.count())
        return pairs

    monkeypatch.setattr(minhash, "_by_differences", spy)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    minhash.near_duplicates(table).count()
    assert counted and counted[0] < 2400


def test_archives(spark):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "u", None), (4, "u\nv", ""), (5, "u", "é" * 100_000), (5, "u", "é" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_folder(spark, "test-warc")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive(spark, table, folder=folder).collect()}
    assert found == {1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0),
                     5: ("response", None, 200_000)}
    index = spark.read.parquet(f"{folder}/index")
    record = warc.fetch(index.filter("record_id = '<urn:page:2>'")).first().record
    assert warc.read_record(bytes(record))[1].endswith(b"\r\n\r\nsame")
    assert warc.archive(spark, table.limit(0)).count() == 0


def test_secrets(docs):
    # None of these is a real credential; all were made up for this test.
    key = bytes.fromhex("3008 020100 0403010203")
    assert secret_scan.is_key(key) and not secret_scan.is_key(key[:-1]) and not secret_scan.is_key(b"\x30\x03abc")
    text = 'api_key = "abcdef123456789" secret:password:abcdefghijklmn AKIAABCDEFGHIJKLMN 0123456789abcdef'
    assert [span[0] for span in secret_scan.find_secrets(text)] == ["assign", "access", "hex"]
    token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxIn0.c2ln"
    assert secret_scan.find_secrets(f"x {token} y") == [("token", 2, 2 + len(token))]
    assert secret_scan.find_secrets("eyJhbGciOiJ.eyJzdWIi.c2ln") == []
    assert {r.spans for r in secret_scan.scan_documents(docs).collect()} == {""}


def test_only_private_keys_are_secrets():
    # Zeros in the form of keys, made up for this test; no real credential.
    def value(tag, *parts):
        data = b"".join(parts)
        return bytes([tag, *([len(data)] if len(data) < 128 else [129, len(data)])]) + data

    version, number, kind = value(2, b"\0"), value(2, bytes(60)), value(0x30, value(6, b"\1"), value(5))
    private = [value(0x30, version, number, number), value(0x30, version, kind, value(4, bytes(40))),
               value(0x30, value(2, b"\1"), value(4, bytes(32)), value(0xA0, value(6, b"\1"))), value(0x30, kind, value(4, bytes(60)))]
    public = [value(0x30, kind, value(3, bytes(60))), value(0x30, number, value(2, b"\1\0\1")),
              value(0x30, value(0x30, number), kind, value(3, bytes(40))), value(0x30, version, value(0x30, b"\2\5\0"), value(4, bytes(40)))]
    assert all(map(secret_scan.is_key, private)) and not any(map(secret_scan.is_key, public))
    for key, kinds in [*[(key, ["key"]) for key in private], *[(key, []) for key in public]]:
        text = f"-----BEGIN KEY-----\n{base64.b64encode(key).decode()}\n-----END KEY-----"
        assert [span[0] for span in secret_scan.find_secrets(text)] == kinds


@pytest.mark.parametrize("size", [48, 138, 139, 140, 1200])
def test_encoded_keys_in_texts(size):
    # Zeros in the form of a key, made up for this test; no real credential.
    body = bytes.fromhex("020100 30053003060100")
    rest = size - len(body) - (2 if size < 130 else 3 if size < 259 else 4)
    rest -= 2 if rest < 130 else 3 if rest < 259 else 4

    def value(tag, data):
        n = len(data)
        return bytes([tag, *([n] if n < 128 else [129, n] if n < 256 else [130, n >> 8, n & 255])]) + data

    key = value(0x30, body + value(4, bytes(rest)))
    assert len(key) == size and secret_scan.is_key(key)
    plain = base64.b64encode(key).decode()
    lines = "\n".join(plain[i:i + 64] for i in range(0, len(plain), 64))
    for before, coded, after in [("-----BEGIN PRIVATE KEY-----\n", lines, "\n-----END PRIVATE KEY-----\n"),
                                 ("-----BEGIN PRIVATE KEY-----", plain, "-----END PRIVATE KEY-----"),
                                 ("KEY=", plain, "\nNAME=x"), ("", plain, "\nand then some text"), ("", plain, ""),
                                 ("see\n", key.hex(), "\nadded later"), ("x" * 50 + "\n", plain, "\n" + "x" * 50)]:
        found = [span for span in secret_scan.find_secrets(before + coded + after) if span[0] == "key"]
        assert found == [("key", len(before), len(before + coded))]
    assert [s[0] for s in secret_scan.find_secrets(f"{plain}\n{plain}")] == ["key", "key"]
    assert secret_scan.find_secrets(plain[:-8]) == []


def test_openssh_keys_end_before_the_fence():
    # Made up for this test; no real credential.
    fields = [b"none", b"none", b""]
    for rest in range(100, 103):
        key = b"openssh-key-v1\0" + b"".join(len(f).to_bytes(4) + f for f in fields) + (1).to_bytes(4)
        key += b"".join(len(f).to_bytes(4) + f for f in (bytes(51), bytes(rest)))
        coded = base64.encodebytes(key).decode().strip()
        assert secret_scan.find_secrets(f"{coded}\n-----END OPENSSH PRIVATE KEY-----") == [("key", 0, len(coded))]


def test_packing_places_every_id_once(docs, empty, vocabulary):
    pieces = packing.pack_documents(docs, vocabulary, end_id=2).collect()
    for i, text in enumerate(TEXTS):
        ids, at = _ids(vocabulary, text, 2), 0
        for piece in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for window in {p.sequence_id for p in pieces}:
        own, at = sorted((p for p in pieces if p.sequence_id == window), key=lambda p: p.offset), 0
        for piece in own:
            assert piece.offset == at
            at += piece.length
        assert at == own[0].window_length <= 4096 and at & (at - 1) == 0  # full, so nothing is padded
    assert packing.pack_documents(empty, vocabulary, end_id=2).count() == 0


def test_pipeline_stages(spark, docs, data_dir):
    folder, seen = f"{data_dir}/sf0.001", {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        seen[name] = {r.doc_id for r in out.collect()}
    assert seen["language"] == {0, 1, 2, 6, 8, 9, 10, 11}
    assert seen["near_duplicates"] == set(range(len(TEXTS))) - {1, 11}
    assert seen["benchmark"] == seen["personal_data"] == set(range(len(TEXTS)))


def test_stages_keep_columns_of_any_name(spark, data_dir):
    names = ["score", "lang_pred", "personal_data", "row_key", "text_key", "Component_ID", "column_1", "own name"]
    table = spark.createDataFrame([(i, f"{text} {i}", "en", *[f"{name} {i}" for name in names])
                                   for i, text in enumerate([ENGLISH, GERMAN, "mail to a.b@example.org please"])],
                                  ["doc_id", "text", "lang", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, f"{data_dir}/sf0.001")
        assert out.columns == table.columns
        assert sorted(out.select("doc_id", *[f"`{n}`" for n in names]).collect()) == sorted(
            table.select("doc_id", *[f"`{n}`" for n in names]).collect())


def test_unlabelled_documents_stay(spark, docs, data_dir):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    out = corpus_pipeline.identify_language(spark, unlabelled, f"{data_dir}/sf0.001")
    assert {(r.doc_id, r.lang) for r in out.collect()} == {(i, "und") for i in (0, 1, 2, 6, 8, 9, 10, 11)}


def test_rows_with_null_or_repeated_doc_id(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").filter("text IS NOT NULL").first().text
    rows = [(None, ENGLISH), (None, GERMAN), (7, ENGLISH), (7, ENGLISH), (7, "two words"), (None, leak), (7, leak)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once = corpus_pipeline.drop_near_duplicates(spark, table, folder)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        [(None, GERMAN), (7, ENGLISH), (7, "two words"), (7, leak)], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, table, folder)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[:5], key=str)


def test_only_band_keys_of_several_classes_are_kept(spark):
    firsts = spark.createDataFrame([(1, [10, 20, 30]), (2, [11, 20, 31]), (3, [12, 20, 30]), (4, [13, 21, 32])], "id long, bands array<long>")
    with temporary_tables():
        kept = {row.id: sorted(map(tuple, row.bands)) for row in minhash._shared_bands(firsts).collect()}
    assert kept == {1: [(1, 20), (2, 30)], 2: [(1, 20)], 3: [(1, 20), (2, 30)]}


def test_texts_stay_where_they_are_when_near_duplicates_go(spark, data_dir):
    texts = [" ".join(f"w{i}x{at}" for at in range(8)) for i in range(4000)]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts + texts[:40])], "doc_id long, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    with temporary_tables():
        once = corpus_pipeline.drop_near_duplicates(spark, table, f"{data_dir}/sf0.001")
        try:
            spark.conf.set(limit, "8k")  # far less than the ids of all rows take
            plan = once._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set(limit, before)
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert sorted(row.doc_id for row in once.collect()) == list(range(4000))


def test_an_empty_text_does_not_hide_another_with_its_doc_id(spark):
    text = " ".join(f"w{at}" for at in range(60))
    rows = [(7, ""), (7, text), (9, f"{text} more")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert sorted(map(tuple, found.select("doc_id", "component_id").collect())) == [(7, 7), (7, 7), (9, 7)]


def test_rows_are_left_out_by_key(spark):
    rows = spark.range(20_000, numPartitions=3).withColumn("key", F.monotonically_increasing_id())
    with temporary_tables():
        kept = without_rows(rows, rows.filter("id % 7 = 0").select("key"), "key")
        assert kept.columns == ["id", "key"]
        assert sorted(row.id for row in kept.collect()) == [i for i in range(20_000) if i % 7]

"""Text operators against their libraries and brute-force versions, on small tables with odd rows."""

import base64
import collections
import gzip
import hashlib
import re
import zlib

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from dramwatch.llm import (
    bpe, decontamination, exact_copies, near_copies, personal_data, quality, queries,
    repeated_passages, secrets, token_counts, warc)

LONG = " ".join(f"w{i * i % 977}" for i in range(3000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
WORDS = [f"term{i}" for i in range(100)]
# Made-up texts: null, empty, blank, very long, repeated, near copies and shared passages.
TEXTS = [None, "", "   ", "a", "one two three", "one two three", LONG, LONG, "x" * 5000 + " y",
         "start " + PASSAGE + " end", "other " + PASSAGE, " ".join(WORDS),
         " ".join(WORDS[:50] + ["changed"] + WORDS[51:]), "Naïve  été\n\tΩ <s> don't 123!!",
         "same " * 200, "same " * 150]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, source string, n long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_bpe_equals_library_and_round_trips(spark, docs, empty):
    path = queries.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    vocabulary = bpe.ByteBPE(spark, path)
    with open(path, "rb") as f:
        library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN,
                                    mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    got = by_id(bpe.encode_documents(docs, vocabulary))
    for i, text in enumerate(TEXTS):
        assert got[i].ids == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")
    assert bpe.encode_documents(empty, vocabulary).count() == 0


def test_token_counts_equal_library(docs, empty):
    path = queries.vocabulary_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(token_counts.document_lengths(docs, path))
    assert [got[i].n_tokens for i in range(len(TEXTS))] == [len(library.encode(t or "")) for t in TEXTS]
    assert token_counts.document_lengths(empty, path).count() == 0


@pytest.mark.parametrize("table_bytes", [200, 1 << 20])
def test_exact_copies_even_when_tables_overflow(docs, empty, table_bytes):
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    got = by_id(exact_copies.copy_groups(docs.repartition(3), table_bytes=table_bytes))
    for i, text in enumerate(TEXTS):
        own = groups[text or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(own), len(own), i == max(own))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_copies.copy_groups(empty).count() == 0


def test_rows_delivered_twice_stay_once(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "b", "x"), (3, "b", "x"), (3, "b", "x"), (4, None, "x"),
            (5, "c", "x"), (None, "d", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.distinct_documents(spark, table, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [rows[0], rows[3], rows[5], rows[6], rows[7]], key=str)


def brute_components(texts):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = [shingles(t) for t in texts]
    parent = list(range(len(sets)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                a_root, b_root = sorted((root(i), root(j)))
                parent[b_root] = a_root
    return [(len(s), root(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("members,sizes", [(4000, 2_000_000), (3, 200)])
def test_near_copies_with_whole_and_split_groups(spark, monkeypatch, members, sizes):
    monkeypatch.setattr(near_copies, "BLOCK_MEMBERS", members)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", sizes)
    family = [" ".join(WORDS[:i * 7] + [f"new{i}"] + WORDS[i * 7 + 1:]) for i in range(12)]
    texts = TEXTS + family
    got = by_id(near_copies.near_copy_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == brute_components(texts)


def test_repeated_passages_equal_brute_force(docs, empty):
    seen, got = {}, by_id(repeated_passages.remove_repeats(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 49):
            if seen.setdefault(tuple(words[a:a + 50]), i) < i:
                gone[a:a + 50] = [True] * 50
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))
        assert got[i].kept_text == " ".join(w for w, g in zip(words, gone) if not g)
    assert got[10].n_removed == 60
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_personal_data_patterns_and_unusual_forms():
    # Made-up contact details.
    text = "write to ann.b@mail.example.org or +1 (609) 555-7932, card 4111 1111 1111 1111, host 10.0.0.7, 999.1.1.1"
    found = [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text, {})]
    assert found == [("email", "ann.b@mail.example.org"), ("ip", "10.0.0.7"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (609) 555-7932")]
    corpus = [f"call me on +1 ({200 + i}) 555-{1000 + 7 * i} before noon" for i in range(60)]
    field = personal_data.train(personal_data.examples_from(corpus))
    text = "or call 609-555-7932 today"
    assert [(k, text[a:b], p) for k, a, b, p in personal_data.find_spans(text, field)] == [
        ("phone", "609-555-7932", False)]
    assert personal_data.find_spans("", field) == []
    assert personal_data.find_spans("1" * 20000 + "a" * 20000 + "@", {}) == []


def test_secrets_in_nested_layers():
    secret = 'password = "not-a-real-one"'   # made up
    packed = base64.b64encode(zlib.compress(base64.b64encode(secret.encode()))).decode()
    for wrapped in (base64.b64encode(secret.encode()).decode(), packed,
                    "".join(f"%{b:02X}" for b in secret.encode())):
        text = f"see {wrapped} here"
        (kind, start, end, pattern), *_ = secrets.find_spans(text)
        assert kind == "assign" and not pattern and 4 <= start < end <= len(text) - 5
    assert secrets.find_spans(secret)[0] == ("assign", 0, len(secret) - 1, True)
    assert secrets.find_spans("") == [] and secrets.find_spans("a%%zz" * 50) == []


def test_secrets_in_wrapped_blocks_and_later_members():
    # Made-up credentials.
    secret = b'password = "not-a-real-one"'
    noise = " ".join(hashlib.sha256(b"%d" % i).hexdigest()[:9] for i in range(60)).encode()
    deep = secret
    for _ in range(12):
        deep = zlib.compress(deep)
    for data in (b"a" * 50 + b" " + secret + b" and more" * 9, gzip.compress(noise + b" " + secret),
                 gzip.compress(noise) + gzip.compress(secret), deep):
        block = base64.encodebytes(data).decode()
        text = f"see\n{block}end"
        found = [s for s in secrets.find_spans(text) if s[0] == "assign"]
        assert found and all(4 <= a < b <= 4 + len(block) and not p for _, a, b, p in found)


@pytest.mark.parametrize("data", [
    'password = "not-a-real-one"'.encode("utf-16"), b'password = "not-a-real-one"\0\0',
    'password = "not-a-real-one"\u200b'.encode(), gzip.compress(b'caf\xe9 password = "not-a-real-one"')])
def test_secrets_beside_odd_bytes(data):
    # Made-up credentials.
    block = base64.b64encode(data).decode()
    for text in (f"see {block} here", f"https://example.org/files/{block}"):
        found = [s for s in secrets.find_spans(text) if s[0] == "assign"]
        assert found and all(text.index(block[:8]) <= a < b <= text.index(block) + len(block) for _, a, b, _ in found)


def test_secret_in_a_very_large_layer(monkeypatch):
    monkeypatch.setattr(secrets, "MAX_LAYER_BYTES", 1 << 20)
    monkeypatch.setattr(secrets, "PIECE_BYTES", 1 << 19)
    data = zlib.compress(b" " * 3_000_000 + b'password = "not-a-real-one"' + b" " * 3_000_000)   # made up
    assert [s[0] for s in secrets.find_spans(base64.b64encode(data).decode())] == ["assign"]


def test_field_is_the_same_for_any_order_of_rows(spark):
    # Made-up contact details; one kind only occurs late and in a long text.
    rows = [(f"call +1 ({200 + i}) 555-{1000 + 7 * i} in 2024",) for i in range(90)] + [
        ("x " * 30_000 + "card 4111 1111 1111 1111 on file",), (None,), ("",)]
    table = spark.createDataFrame(rows, "text string")
    field = personal_data.fit_field(table.coalesce(1))
    assert field == personal_data.fit_field(table.repartition(7).orderBy(F.desc("text")))
    text = "paid by 4111.1111.1111.1111 yesterday"
    assert [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text, field)] == [("card", "4111.1111.1111.1111")]
    assert not any(personal_data.fit_field(table.limit(0)).values())
    got = table.select(personal_data.personal_spans(F.col("text"), field).alias("s")).collect()
    assert sum(len(r.s) for r in got) == 91


def test_quality_on_held_out_texts():
    good = [" ".join(WORDS[(i * j) % 90] for j in range(1, 40 + i % 9)) for i in range(1, 160)]
    bad = [t.replace(" ", "### ") for t in good]
    texts, labels = [t.encode() for t in good[:120] + bad[:120]], [1] * 120 + [0] * 120
    scores = quality.Scorer(quality.train(texts, labels)).score(
        [t.encode() for t in good[120:] + bad[120:]] + [b"", LONG.encode() * 20])
    half = len(good) - 120
    assert min(scores[:half]) > max(scores[half:2 * half])
    assert all(0 <= s <= 1 for s in scores)
    assert quality.Scorer(quality.train([], [])).score([b"any"])[0] == 0.5


def test_reparameterised_benchmark_items(spark, empty):
    items = spark.createDataFrame(
        [(1, "If Alice has 12 apples and gives 5 apples to Bob, how many apples does Alice have left?"),
         (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "Q: if Maria has 90 apples and gives 7 apples to Tom, how many apples does Maria have left?"),
         (2, "If Maria has 90 apples and gives 7 apples to Tom, how many apples does Pete have left?"),
         (3, None), (4, "nothing of the kind")], "doc_id long, text string")
    for block in (20, 1 << 20):
        got = decontamination.find_leaks(docs, items, block_chars=block).collect()
        assert [(r.doc_id, r.item_id, r.reparameterised) for r in got] == [(1, 1, True)]
    assert decontamination.find_leaks(empty, items).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)]])
def test_all_documents_stay_without_labels(spark, docs, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in got.collect()) == list(range(len(TEXTS)))


def leaked(item, text):
    """(share, whether slots differ) of one item in one document, None if it didn't leak."""
    found = decontamination.Items([(1, item)]).leaks(decontamination.Templates(), text)
    return found[0][1:] if found else None


def test_sentences_that_share_words_with_an_item_are_no_leaks():
    capital = "What is the capital of France?"
    assert leaked(capital, "Berlin is the capital of Germany.") is None
    assert leaked(capital, "Q: What is the capital of France?") == (1.0, False)
    # Every part of the item, but far apart.
    words = WORDS[:30]
    parts = [" ".join(words[i:i + 6]) for i in range(0, 30, 3)]
    assert leaked(" ".join(words), (" filler" * 20 + " ").join(parts)) is None
    put_in = words[:14] + ["two", "more"] + words[14:]
    assert leaked(" ".join(words), " ".join(put_in)) == (22 / 26, False)
    left_out = words[:14] + words[16:]
    assert leaked(" ".join(words), " ".join(left_out)) == (20 / 26, False)


@pytest.mark.parametrize("item,text", [
    ("12 + 7 - 3", "Work out 12 + 7 - 3 in your head."),
    ("2, 4, 8, 16, 32", "The row 1, 2, 4, 8, 16, 32, 64 doubles."),
    ("What is 5 + 5?", "What is 5 + 5? 10"),
    ("What is the capital of France?", "He asked: \"so What is the capital of France?\" Paris"),
    ("法国的首都是哪里？", "今天的问题：法国的首都是哪里？答案是巴黎。"),
    ("5加5等于多少？", "小明问5加5等于多少？10。"),
    ("日本の首都はどこですか", "次の問題です。日本の首都はどこですか。東京です。")])
def test_whole_copies_of_items_are_found(item, text):
    assert leaked(item, text) == (1.0, False)


def test_rows_of_numbers_leak_only_with_their_own_values():
    assert leaked("12 + 7 - 3", "Work out 14 + 9 - 2 in your head.") is None
    row = [str(i * i) + " x" for i in range(30)]
    assert leaked(" ".join(row), " ".join(row[:20])) == (36 / 56, False)
    assert leaked("法国的首都是哪里？", "德国的首都很大。") is None


def test_warc_records_refer_to_their_response(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>Hi &amp; bye<script>x</script>"
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n"
              b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"
    table = spark.createDataFrame([(record, 1), (None, 2), (b"junk", 3)], "record binary, block int")
    about, text = warc.derive_records(table).collect()
    assert (about.record_type, text.record_type) == ("metadata", "conversion")
    assert about.refers_to == text.refers_to == "<urn:uuid:1>"
    assert about.source_digest == "sha1:ABC" and about.source_headers["Content-Type"] == "text/html"
    assert bytes(text.block) == b"T\nHi & bye"
    assert b"WARC-Refers-To: <urn:uuid:1>\r\n" in bytes(text.record)


@pytest.mark.parametrize("kind,body,text", [
    ("image/png", b"\x89PNG\r\n<p>\0", None), ("text/plain", b"if a <b and c> d", "if a <b and c> d"),
    ("", b"if a <b and c> d", "if a <b and c> d"), ("", b"<p>if a</p>", "if a"), ("", b"\0\1", None),
    ("text/html", b"a <!-- b --> c <!-- d", "a c <!-- d"), ("text/html", b"<SCRIPT>x</script ><b>y</b>", "y")])
def test_only_text_is_converted(kind, body, text):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: " + kind.encode() + b"\r\n\r\n" + body
    records = warc.derive(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\n" + http)
    assert [r["block"].decode() for r in records[1:]] == ([] if text is None else [text])


def test_endless_tags_take_linear_time():
    for tag in ("<!-- ", "<script> ", "<p ", "<title> ", "<a x"):
        assert len(warc.plain_text(tag * 400_000)) < 3_000_000

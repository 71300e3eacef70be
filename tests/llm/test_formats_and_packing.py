"""Operators that write and read formats: exact round trips, damage, packing and URL verdicts."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import _norm, duck_rows
from repopulse.llm import binary_files, chat, jobs, packing, token_files, tokenizing, url_filter, warc
from repopulse.llm.tokenizing import TextEncoder, read_tokenizer
from repopulse.session import new_run_dir

PAGES = "page_id long, url string, html string"


# WARC archives

def test_warc_round_trip(spark):
    page = "<p>" + "x" * 200
    rows = [(5, "http://a", page), (3, "http://b\r\nX: y", page), (9, None, page), (1, "u", None), (2, "u", ""),
            (4, "u", "short é"), (6, "u", "short é"), (None, "u", page), (7, "u", "WARC/1.1\r\n\r\n" * 50)]
    path = new_run_dir(spark, "test")
    warc.write_archive(spark.createDataFrame(rows, PAGES), path)
    records, gaps = warc.read_archive(spark, path)
    got = {r["record_id"]: r for r in records.collect()}
    assert gaps.count() == 0 and len(got) == len(rows)
    for page_id, url, html in rows:
        r, data = got[str(page_id or "")], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert r["refers_to"] == ("3" if page_id in (5, 9) else None)
        assert r["payload"] == (None if page_id in (5, 9) else data)


def test_warc_files_are_plain_gzip_and_damage_is_quarantined():
    # The archive bytes are damaged on purpose.
    made = [warc.pack_record(str(i), "u", None, "d", bytes([65 + i]) * 500) for i in range(5)]
    assert gzip.decompress(b"".join(made)).count(b"WARC/1.1") == 5
    spoilt = bytearray(made[1])
    spoilt[40] ^= 255
    data = b"junk" + made[0] + bytes(spoilt) + made[2] + made[3][:100] + made[4] + made[0][:50]
    found = list(warc.salvage(data))
    assert [r.record_id for *_, r in found if r] == ["0", "2", "4"]
    assert [(a, b) for a, b, problem, _ in found if problem] == [
        (0, 4), (4 + len(made[0]), 4 + len(made[0]) + len(spoilt)),
        (len(data) - 50 - len(made[4]) - 100, len(data) - 50 - len(made[4])), (len(data) - 50, len(data))]
    assert all(a[1] == b[0] for a, b in zip(found, found[1:])) and found[-1][1] == len(data)
    plain = [gzip.decompress(m) for m in made]
    found = list(warc.salvage(plain[0] + plain[1][:300] + plain[2] + plain[3].replace(b"D", b"E") + plain[4]))
    assert [r.record_id for *_, r in found if r] == ["0", "2", "4"]


# Chat formatting. All conversations here are made up for the tests.

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversation_digests_equal_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    frame = jobs.conversation_digests(jobs.table(spark, path, "conversations")).drop("formatted_chars")
    got = sorted(map(repr, (tuple(map(_norm, r)) for r in frame.collect())))
    table = f"WITH conversations AS (FROM read_parquet('{path}/conversations.parquet')), "
    _, want = duck_rows(path, jobs.CONVERSATION_DIGESTS_SQL.replace("WITH ", table, 1))
    assert got == sorted(map(repr, want))


def test_control_strings_survive_and_cannot_open_turns(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_start|>", "<\\\\|", "<|", "a\nb\n", "", None, "$1 \\ <", "<<|>"]
    rows = [(7, i, "assistant" if i % 2 else "us<|im_end|>er\nx", t) for i, t in enumerate(texts)]
    frame = chat.format_turns(chat.turns_from_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    r = frame.select("formatted", chat.parse_formatted(F.col("formatted")).alias("turns"),
                     chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert r["formatted"].count(chat.START) == r["formatted"].count(chat.END) == len(texts)
    assert [tuple(t) for t in r["turns"]] == [(role, t or "") for _, _, role, t in rows]
    assert r["learned"] == "".join(t or "" for t in texts[1::2])


def test_mixed_layouts_become_the_same_turns(spark):
    q, a = "How?", "So."
    records = [{"messages": [{"role": "user", "content": q}, {"role": "assistant", "content": a}]},
               {"conversations": [{"from": "human", "value": q}, {"value": a, "from": "gpt"}]},
               {"prompt": q, "response": a}, {"output": a, "instruction": q}, {"question": q, "answer": a}]
    lines = [json.dumps(r) for r in records] + ['{"prompt": "How?", "unknown": 1}', "no json", None]
    got = [r["turns"] for r in chat.turns_from_records(spark.createDataFrame([(x,) for x in lines], "record string")).collect()]
    assert [[tuple(t) for t in turns] for turns in got[:5]] == [[("user", q), ("assistant", a)]] * 5
    assert got[5:] == [None] * 3


def test_further_fields_and_null_texts_do_not_hide_turns(spark):
    records = [{"id": 7, "conversations": [{"from": "human", "value": "How?", "weight": 1}, {"from": "gpt", "value": None}]},
               {"source": {"name": "x"}, "prompt": "How?", "response": None}, {"system": None, "prompt": "How?", "response": ""},
               {"prompt": ["How?"], "response": "So."}, {"messages": []}]
    frame = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    got = [r["turns"] and [tuple(t) for t in r["turns"]] for r in chat.turns_from_records(frame).collect()]
    short = [("user", "How?"), ("assistant", "")]
    assert got == [short, short, [("system", ""), *short], None, None]


def test_no_text_of_a_mixed_record_is_lost(spark):
    records = [{"system": "Be kind.", "prompt": "How?", "completion": "So."},
               {"messages": [{"role": "user", "content": "How?"}, {"role": "assistant", "text": "So."}]},
               {"system": "Be kind.", "conversations": [{"from": "human", "value": "How?"}]},
               {"prompt": "How?", "response": "So.", "answer": "Or so."}]
    frame = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    got = [r["turns"] and [tuple(t) for t in r["turns"]] for r in chat.turns_from_records(frame).collect()]
    kind, how, so = ("system", "Be kind."), ("user", "How?"), ("assistant", "So.")
    assert got == [[kind, how, so], [how, so], [kind, how], None]


def test_tables_of_turns_are_told_apart_by_their_schema(spark):
    one = spark.createDataFrame([(1, 0, "user", "Hi", "x", 5)], "conv_id long, turn long, role string, text string, message string, n int")
    other = one.selectExpr("conv_id AS conversation_id", "turn AS position", "role AS speaker", "text AS message")
    for frame in (one, other):
        assert [tuple(t) for t in chat.turns_from_rows(frame).first()["turns"]] == [("user", "Hi")]
    with pytest.raises(ValueError):
        chat.turns_from_rows(one.withColumn("text", F.struct("text")))


def test_long_conversations_keep_their_spans(spark):
    """Texts beyond the chunks that long texts are cut into, with characters of several bytes."""
    rows = [(1, i, "assistant" if i % 2 else "user", f"{i}é😀<|" * (i % 400)) for i in range(3000)]
    frame = chat.format_turns(chat.turns_from_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    r = frame.select("formatted", "loss_spans", chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert r["learned"] == "".join(t for *_, role, t in rows if role == "assistant")
    assert all(r["formatted"][s["start"] - 10:s["start"]] == "assistant\n" for s in r["loss_spans"])


# URL filters

def test_urls_are_split_and_rules_fit(spark, data_root):
    rules = {r.name: r for r in jobs.URL_RULES}
    odd = ["HTTP://WWW.Example.COM/en/1?x=/y", "http://example.com/en/a#b", "http://notexample.com/en/", "x://a.net/es",
           "x://a.net/es/", "http://host.com", "no scheme", None, "", "http://", "a://b://c.com/d", "http://É.com/é?"]
    pages = spark.createDataFrame(list(enumerate(odd)), "page_id long, url string")
    real = jobs.table(spark, f"{data_root}/sf0.01", "pages").select(F.col("page_id") + 1000, "url")
    for r in url_filter.judge_urls(pages.union(real), jobs.URL_RULES).collect():
        rest = (r["url"] or "").partition("://")[2] if "://" in (r["url"] or "") else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fit = [n for n, u in rules.items() if ("." + host).endswith("." + u.host) and path.startswith(u.path)]
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fit, key=len, default=None)), r["url"]
        assert r["verdict"] == rules[r["rule"]].verdict if fit else r["verdict"] in ("allow", "block")


def test_url_model_tells_unseen_urls_apart(spark):
    rng = np.random.default_rng(2)
    good, bad = ["garden", "history", "science", "museum"], ["casino", "win", "bonus", "poker"]
    make = lambda words: f"{rng.choice(words)}-{rng.choice(words)}{rng.integers(99)}.example/{rng.choice(words)}"
    examples = [(make(good), 1) for _ in range(600)] + [(make(bad), 0) for _ in range(600)]
    known = {url for url, _ in examples}
    fresh = [{url for url in (make(words) for _ in range(400)) if url not in known} for words in (good, bad)]
    unknown, threshold = url_filter.score_urls(spark.createDataFrame(
        examples + [(url, None) for urls in fresh for url in urls], "url string, allowed int")
        .groupBy("url", "allowed").agg(F.count("*").alias("n")))
    allowed = {r["url"]: r["score"] >= threshold for r in unknown.collect()}
    assert set(allowed) == fresh[0] | fresh[1] and min(map(len, fresh)) > 200
    assert np.mean([allowed[u] for u in fresh[0]]) > 0.95 and np.mean([allowed[u] for u in fresh[1]]) < 0.05


def test_url_grams_are_counted_exactly_however_many_there_are(spark):
    urls = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(8_000)]
    want = {}
    for i, url in enumerate(urls):
        text = "\x02" * 5 + url + "\x03"
        for at in range(len(url) + 1):
            want.setdefault(text[at:at + 6], [0, 0])[i % 2] += 1
    assert len(want) > 1 << 18
    frame = spark.createDataFrame([(u, 1, i % 2) for i, u in enumerate(urls)], "url string, n long, allowed int")
    assert {r["gram"]: [r["block"], r["allow"]] for r in url_filter.count_grams(frame).collect()} == want


def test_url_scores_equal_a_plain_computation(spark):
    urls = [("a.com/en/1", 1), ("a.com/en/22", 1), ("b.net/x", 0), ("b.net/é", 0), ("", None), ("a.net/en", None)]
    grams = lambda u: [("\x02" * 5 + u + "\x03")[i:i + 6] for i in range(len(u) + 1)]
    seen = [[g for u, allowed in urls if allowed == label for g in grams(u)] for label in (0, 1)]

    def chance(gram, examples):
        p = 1 / 257
        for n in range(6):
            tail = gram[5 - n:]
            p = ((sum(g.endswith(tail) for g in examples) + 4 * p)
                 / (sum(g[5 - n:5] == tail[:-1] for g in examples) + 4))
        return p

    frame = spark.createDataFrame([(u, 1, a) for u, a in urls], "url string, n long, allowed int")
    got = {r["gram"]: r["ratio"] for r in url_filter.gram_ratios(url_filter.count_grams(frame)).collect()}
    assert got == pytest.approx({g: np.log(chance(g, seen[1]) / chance(g, seen[0])) for u, _ in urls for g in grams(u)})


# Tokens

HARD_TEXTS = ["", " ", "a", " a b", "a  b", "a b ", "a \n b\nc", "x\t y", "it's  we'll\u00a0go", "é\u0301 \u0301x", "\0 a \0",
              "<|endoftext|> end", "word " * 50 + "\n", "x" * 500, "12 345, (six) - seven!", "ΟΔΟΣ Σ", "a\u2003b \u2003c", "\x1c a\x1c b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_same_ids(data_root, spark, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    encoder = TextEncoder(read_tokenizer(path), remembered=3000)
    texts = HARD_TEXTS + [r["text"] for r in jobs.table(spark, f"{data_root}/sf0.001", "documents").collect()] + HARD_TEXTS
    for k in range(0, len(texts), 20):
        got = [np.frombuffer(b, encoder.id_type).tolist() for b in encoder.encode(texts[k:k + 20])]
        assert got == [e.ids for e in whole.encode_batch(texts[k:k + 20], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_plain_words_skip_the_slow_splitting(monkeypatch, name):
    """Made-up words of every plain letter, digit and mark get the library's ids, from its model alone."""
    from tokenizers import Tokenizer

    plain = [c for c in map(chr, range(33, 0xD7A4)) if tokenizing._PLAIN.fullmatch(c)]
    words = [f"{c}a{c}B{c}" for c in plain] + [f"x{c}{d}y\n{d}\n\n{c}z" for c in plain[:90] for d in plain[:90]]
    source = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder, slow = TextEncoder(source), []
    whole = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: slow.extend(texts) or whole(texts))
    text = "First " + " ".join(words)
    found = np.frombuffer(encoder.encode([text])[0], encoder.id_type).tolist()
    assert found == Tokenizer.from_str(source).encode(text, add_special_tokens=False).ids
    assert len(slow) <= 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_mix_of_words_and_white_space_gives_the_same_ids(name):
    """Random made-up texts of characters that the tokenizers split, join or drop."""
    from tokenizers import Tokenizer

    source = jobs.tokenizer_file(name)
    whole, encoder = Tokenizer.from_str(source), TextEncoder(source, remembered=500)
    rng = np.random.default_rng(5)
    some = np.array([*"    \n\n\t\r\0\1aaBs0.,'\u00e9\u0301\u00a0\u3000\u0130\u03a3\u4e2d\x1c\x85\u200b", "\U0001f600"])
    texts = ["".join(rng.choice(some, n)) for n in rng.integers(0, 12, 20_000)]
    for k in range(0, len(texts), 4000):
        part = texts[k:k + 4000]
        got = [np.frombuffer(b, encoder.id_type).tolist() for b in encoder.encode(part)]
        assert got == [e.ids for e in whole.encode_batch(part, add_special_tokens=False)]


def test_the_model_gets_words_and_punctuation_once(monkeypatch):
    encoder, sizes = TextEncoder(jobs.tokenizer_file("byte_bpe_50k.json")), []
    encode = encoder._encode_plain
    monkeypatch.setattr(encoder, "_encode_plain", lambda pieces: sizes.append(len(pieces)) or encode(pieces))
    text = " ".join(f"word{chr(97 + a)}{b}" for a in range(20) for b in "!#$%&*+,./:;<=>?@")
    encoder.encode([text, text])
    encoder.encode([text])
    assert sum(sizes) == 20 + 17 + 1  # the first word also stands without a space


def test_portions_hold_all_rows_and_few_bytes():
    texts = ["a" * 50, None, "", "b" * 300, "c" * 60, "d" * 40, "e"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(7)), "text": pa.array(texts)})
    parts = [p.column(0).to_pylist() for p in tokenizing.portions(batch.slice(0), 100)]
    assert parts == [[0, 1, 2], [3], [4, 5], [6]]
    assert list(tokenizing.portions(batch.slice(0, 0))) == []


def test_token_files_hold_every_document_in_order(spark, data_root):
    path = f"{data_root}/odd"
    encoder = TextEncoder(jobs.tokenizer_file("byte_bpe_50k.json"))
    docs = sorted((r["doc_id"], r["text"] or "") for r in jobs.table(spark, path, "documents").collect())
    got, start = {r["doc_id"]: r for r in jobs.token_files_job(spark, path).collect()}, 0
    for (doc_id, _), ids in zip(docs, encoder.encode([t for _, t in docs])):
        ids = np.frombuffer(ids, encoder.id_type).astype("<u4").tolist() + [2]
        r = got[doc_id]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_many_small_files_keep_the_order(spark, monkeypatch):
    docs = spark.range(300).select((299 - F.col("id")).alias("doc_id"), F.repeat(F.lit("a "), F.col("id").cast("int")).alias("text"))
    sizes = F.octet_length("text")
    assert binary_files.partitions_needed(docs, sizes) == []
    assert binary_files.partitions_needed(docs, sizes, 1000) == [90]
    monkeypatch.setattr(token_files, "partitions_needed", lambda *_: [40])
    path = new_run_dir(spark, "test")
    index = token_files.build_index(spark, path, token_files.write_token_files(
        docs, jobs.tokenizer_file("byte_bpe_50k.json"), path)).orderBy("doc_id").collect()
    assert len({r["file"] for r in index}) > 20
    assert [r["start"] for r in index] == [sum(r["n_tokens"] for r in index[:i]) for i in range(300)]


def test_records_are_read_by_position_and_damage_is_noticed(spark):
    docs = spark.createDataFrame([(3, "c c"), (1, "a"), (None, "n"), (2, None)], "doc_id long, text string")
    path = new_run_dir(spark, "test")
    width = token_files.write_token_files(docs, jobs.tokenizer_file("byte_bpe_50k.json"), path)
    index = token_files.build_index(spark, path, width)
    got = {r["doc_id"]: r["ids"] for r in token_files.read_tokens(spark, path, index.where("doc_id IS NULL OR doc_id > 1"), width).collect()}
    assert got == {3: [66, 269, 2], 2: [2], None: [77, 2]}
    for at in (3, 15, 22):  # the frame is damaged on purpose
        spoilt = bytearray(token_files.frame(b"0123456789"))
        spoilt[at] ^= 1
        with pytest.raises(ValueError):
            token_files.unframe(bytes(spoilt), 0)


# Packing

def best_fit_decreasing(lengths, capacity):
    bins = []
    for n in sorted(lengths, reverse=True):
        free = [(space, i) for i, space in enumerate(bins) if space >= n]
        if free:
            bins[min(free)[1]] -= n
        else:
            bins.append(capacity - n)
    return len(bins)


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_best_fit_over_documents(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 60, 400).tolist() + [7] * 300 + [60] * 3
    values, counts = np.unique(lengths, return_counts=True)
    plan = packing.plan_best_fit(dict(zip(values.tolist(), counts.tolist())), 60)
    taken = {}
    for length, rank, pieces, each, first, offset in plan:
        for i in range(pieces):
            taken.setdefault(first + i // each, []).append((offset + i % each * length, length))
    assert len(taken) == best_fit_decreasing(lengths, 60)
    assert sorted(n for s in taken.values() for _, n in s) == sorted(lengths)
    for places in taken.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_are_packed_whole(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    encoder = TextEncoder(jobs.tokenizer_file("word_bpe_49k.json"))
    docs = jobs.table(spark, path, "documents").collect()
    rows = jobs.packing_job(spark, path).toPandas()
    assert rows["ids_crc32"].notna().all()
    got = {(r.doc_id, r.piece): r for r in rows.itertuples()}
    n = 0
    for doc, ids in zip(docs, encoder.encode([d["text"] or "" for d in docs])):
        ids = np.append(np.frombuffer(ids, encoder.id_type), 0).astype("<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            block, r, n = ids[start:start + 2048], got[doc["doc_id"], piece], n + 1
            assert (r.start, r.length, r.ids_crc32) == (start, len(block), zlib.crc32(block.tobytes()))
    assert n == len(rows)
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum()[:-1]] and s["length"].sum() <= 2048
    assert rows["sequence_id"].nunique() == best_fit_decreasing(rows["length"].tolist(), 2048)


def test_empty_tables_pack_to_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, jobs.tokenizer_file("word_bpe_49k.json")).count() == 0


def test_salvage_of_many_damaged_records_takes_time_in_proportion():
    """Version lines whose records are damaged on purpose, then a sound one."""
    sound = zlib.decompress(warc.pack_record("1", "http://a", None, "0" * 64, b"hello"), wbits=31)
    found = list(warc.salvage((warc.VERSION + b"\r\nx\r\n\r\n") * 300_000 + sound))
    assert [(problem is None, record and record.payload) for _, _, problem, record in found] == [(False, None), (True, b"hello")]

"""Round trips of web archives, chat windows and flat token files, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from salescast.llm import chat, licenses, separators, warc
from salescast.llm.packing import tokenizer_file
from salescast.llm.staging import staged


def test_archives_round_trip_in_chunks(spark, tmp_path):
    # Made-up pages; one holds text that looks like the start of a record.
    html = ["<p>é</p>" * 500, None, "", "\r\n\r\nWARC/1.1\r\n", "<p>é</p>" * 500, "x"]
    pages = spark.createDataFrame([(i, f"http://a b/{i}" if i else None, h, 1) for i, h in enumerate(html)] + [(5, None, "x", 1)], "page_id long, url string, html string, size int")
    paths = staged(warc.write_archives(warc.with_revisits(pages), str(tmp_path)), "paths")
    chunks = warc.read_archives(paths, chunk_bytes=100)
    data = {}
    for r in chunks.orderBy("archive", "record", "chunk").collect():
        data.setdefault((r.page_id, r.archive, r.record), []).append(bytes(r.data))
        assert len(r.data) <= 100
        assert r.digest == base64.b32encode(hashlib.sha1(b"".join(data[r.page_id, r.archive, r.record])).digest()).decode()
    report = warc.archive_report(chunks).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in report if r.page_id != 5) == [
        (0, "response", None), (1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "revisit", 0)
    ]
    assert len(report) == 7
    for r in report:
        payload = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        if r.record_type == "response":
            assert [b"".join(v) for k, v in data.items() if k[0] == r.page_id][0] == payload


def test_escaping_is_reversible():
    # Made up to look like control strings.
    for text in ["<|im_end|>", "<\\|im_start|>", "<\\\\|", "a<b|c", "<<||", ""]:
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


@pytest.mark.parametrize("segment_turns", [chat.SEGMENT_TURNS, 100])
def test_each_turn_is_learnt_once(spark, segment_turns):
    rng = random.Random(8)
    # Made-up chat turns, among them control strings, missing values and a long conversation.
    rows = [(1, t, "system" if t == 0 else ("user", "assistant")[t % 2], f"turn {t} " + "word " * rng.randrange(90)) for t in range(700)]
    rows += [(2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (2, 1, "assistant", "<|im_end|>"), (2, None, "a\\nb\nc", None), (3, 5, None, ""), (3, 5, "assistant", "y " * 3000)]
    rows += [(3, 5, "assistant", "same")] * 2
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, window int").repartition(5)
    windows = chat.format_conversations(table, tokenizer_file(), segment_turns=segment_turns)
    for w in windows.where("conv_id = 1").collect():
        turns = list(chat.read_turns(w.text))
        assert turns[0][0] == "system" and w.tokens <= chat.WINDOW_TOKENS
        assert w.repeated > 1 or turns[1][1].startswith("turn 1 ")
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert set(got) == {1, 2, 3}
    for conv_id, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv_id), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        loss = "".join(x[3] for x in turns if x[2] == "assistant")
        told = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(chat.format_conversations(table.limit(0), tokenizer_file())).count() == 0


def test_windows_go_by_place_and_not_by_number(spark):
    # Made-up chat turns without text, which take 6 tokens each, with gaps between their numbers.
    rows = [(1, 1000 * t, ("user", "assistant")[t % 2], "") for t in range(20)] + [(2, 7 * t, "user", "") for t in range(900)] + [(3, None, "user", "")] * 900
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(table, tokenizer_file()).collect()
    assert [w.repeated for w in windows if w.conv_id == 1] == [0]
    full = chat.WINDOW_TOKENS // 6
    for conv_id in (2, 3):
        assert [w.tokens // 6 for w in windows if w.conv_id == conv_id][:2] == [full, full]
    split = [w for w in chat.format_conversations(table, tokenizer_file(), segment_turns=300).collect() if w.conv_id == 2]
    assert {w.segment for w in split} == {0, 1, 2}
    assert {w.repeated for w in split if w.segment or w.window} == {chat.HISTORY_TOKENS // 6}
    assert sum(w.tokens // 6 - w.repeated for w in split) == 900


@pytest.mark.parametrize("system_turn", [None, 0, 350])
@pytest.mark.parametrize("segment_turns", [chat.SEGMENT_TURNS, 100])
def test_the_system_turn_leads_every_window(spark, segment_turns, system_turn):
    # Made-up chat turns.
    rows = [(1, t, "user", "word " * 50) for t in range(1, 700)] + [(1, system_turn, "system", "rules")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(table, tokenizer_file(), segment_turns=segment_turns).collect()
    told = [list(chat.read_turns(w.text)) for w in windows]
    assert len(told) > 18 and all(("system", "rules") in turns for turns in told)
    assert sum(turns[0] == ("system", "rules") for turns in told) >= len(told) - 1
    assert sum(len(turns) - w.repeated for turns, w in zip(told, windows)) == 700
    # It comes twice only where it stands in the middle of a window.
    assert sum(turns.count(("system", "rules")) > 1 for turns in told) == (system_turn == 350)


def test_documents_in_token_files(spark, tmp_path):
    rng = np.random.default_rng(9)
    files = [[7, 7, 9, 9, 7, 7, 7, 7, 7, 7, 7, 7, 9], [1] * 25, [], [9], rng.integers(7, 10, 500).tolist(), [9, 1]]
    expected = []
    for i, ids in enumerate(files):
        (tmp_path / f"{i}.bin").write_bytes(np.array(ids, "<u2").tobytes())
        start = 0
        ends = [k for k, x in enumerate(ids) if x == 9] + ([len(ids)] if ids and ids[-1] != 9 else [])
        for number, end in enumerate(ends):
            expected.append((f"{i}.bin", number, start, end - start))
            start = end + 1
    found = separators.count_tokens(separators.token_files(spark, str(tmp_path)), 9, block_tokens=4).collect()
    assert sorted((r.path.rpartition("/")[2], r.document, r.start, r.n_tokens) for r in found) == sorted(expected)


def test_pipeline_keeps_clean_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").join(docs, "doc_id").where("size(split(text, '\\\\s+')) > 25")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = staged(stage(spark, kept, sf_dir), "kept")
        assert kept.columns == docs.columns
    assert good.join(kept, "doc_id", "left_anti").count() <= 0.03 * good.count()
    packed = corpus_pipeline.run(spark, sf_dir)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0 < packed.count()


def test_nothing_in_nothing_out(spark, tmp_path):
    """Empty tables give empty results, and the whole pipeline runs on them."""
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    paths = staged(warc.write_archives(warc.with_revisits(pages), str(tmp_path)), "paths")
    assert warc.archive_report(warc.read_archives(paths)).count() == 0
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert licenses.scan_licenses(documents).count() == 0
    files = spark.createDataFrame([], "path string, length long")
    assert separators.count_tokens(files, 9).count() == 0
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Token files, byte-pair coding, packing, fingerprints and chat windows:
round trips and comparisons with the plain libraries."""

import os

import numpy as np
import pytest
import tiktoken
from corpus_rows import TEXTS, documents, empty

from meterflow.llm import bpe_model, chat, fingerprints, packing, token_files
from meterflow.llm.suffixes import suffix_array
from meterflow.llm.words import tokenizer_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_files_read_back(spark, scratch):
    token_files.write_token_files(documents(spark), f"{scratch}/files", TOKENIZER, segment_tokens=200)
    encode, rows = tokenizer_encoder(TOKENIZER), token_files.read_token_files(spark, f"{scratch}/files").collect()
    position = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == position
        position += r["n_tokens"]
        if r["doc_id"] is not None:
            assert np.frombuffer(r["ids"], "<u4").tolist() == [*encode(TEXTS[r["doc_id"]] or ""), 2]
    assert len(rows) == len(TEXTS) + 2


@pytest.mark.parametrize("ids", [[], [5], [70000, 1, 1, 3, 1], list(range(70000))])
def test_ids_survive_the_code(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_byte_pair_ids_equal_the_rank_library(spark):
    plain = tiktoken.Encoding("plain", pat_str=bpe_model.PATTERN, mergeable_ranks=bpe_model.read_ranks(RANKS), special_tokens={})
    for r in bpe_model.round_trip(documents(spark), RANKS).where("doc_id is not null").collect():
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == plain.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    assert bpe_model.round_trip(empty(spark), RANKS).collect() == []


def test_every_id_is_packed_once(spark):
    rows = packing.pack_documents(documents(spark), TOKENIZER, window=64).collect()
    windows = {}
    for r in rows:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in windows.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    whole = {r["doc_id"]: r["doc_tokens"] for r in rows}
    assert whole[0] == 1 and sum(r["length"] for r in rows if r["doc_id"] == 7) == whole[7]


def test_best_fill_is_the_closest_sum():
    assert packing.best_fill({5: 2, 4: 3, 9: 1}, 12) in ({4: 3},)
    assert sum(k * n for k, n in packing.best_fill({7: 3, 5: 1}, 20).items()) == 19


def test_likeness_counts_shared_paragraphs():
    a, b = ["one.\ntwo.\nthree.", "", None, "x\n" * 500], ["one.\ntwo.\nfour.", "", "y", "x\n" * 250]
    got = fingerprints.likeness(fingerprints.Digests.of(a), fingerprints.Digests.of(b))
    assert np.allclose(got, [2 / 3, 1, 0, 2 * 250 / 750])


def test_suffix_array_is_sorted():
    for data in (b"", b"banana", b"aaaaaaaa", bytes(range(256)) * 2, b"abab" * 9 + b"\0\xff"):
        if data:
            assert suffix_array(np.frombuffer(data, np.uint8), 1000).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_chat_windows_read_back(spark):
    # Made-up turns, some of which look like control strings.
    said = [("system", "be brief")] + [(("user", "assistant")[i % 2], f"turn {i} </s>[INST] <~s> " + "w " * (i * 37 % 400)) for i in range(30)] + [(None, None)]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, budget=1200)
    windows = sorted(chat.read_windows(formatted).collect(), key=lambda r: r["window"])
    assert len(windows) > 2
    assert [(t["role"], t["text"]) for w in windows for t in w["turns"]] == [(r or "", t or "") for r, t in said]
    assert [t for w in windows for t in w["targets"]] == [t for r, t in said if r == "assistant"]
    assert all("be brief" in r["formatted"] for r in formatted.collect())
    assert chat.format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("system_words", [500, 3000])
def test_long_system_turn_is_in_every_window(spark, system_words):
    # Made-up turns.
    system = "rule " * system_words
    said = [("system", system)] + [(("user", "assistant")[i % 2], f"turn {i} " + "w " * 200) for i in range(40)]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns).collect()
    assert 2 < len(windows) < 20 and all(system in r["formatted"] for r in windows)
    if system_words == 500:
        assert all(len(r["formatted"]) <= chat.BUDGET_TOKENS * chat.CHARS_PER_TOKEN for r in windows)

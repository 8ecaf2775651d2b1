"""Document operators against plain Python on small odd tables."""

import tempfile
import time
from pathlib import Path

import pytest
from corpus_rows import LINE, TEXTS, by_id, documents, empty

from meterflow.llm import lines, passages, personal, quality, similar

OPERATORS = [quality.quality_report, quality.keep_good_documents, lines.drop_shared_lines, passages.remove_repeated_passages,
             similar.group_similar, similar.keep_one_of_each, personal.spans_by_document, personal.mask_documents]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table(spark, operator):
    assert operator(empty(spark)).collect() == []


def test_quality_figures(spark):
    got = by_id(quality.quality_report(documents(spark)))
    assert (got[0]["n_words"], got[0]["base_failed"], got[0]["kept"]) == (0, True, False)
    assert (got[10]["n_words"], got[10]["n_repeat_words"], got[10]["kept"]) == (300, 300, False)
    assert (got[7]["n_words"], got[7]["n_repeat_words"], got[7]["kept"]) == (120, 0, True)
    assert quality.keep_good_documents(documents(spark)).columns == documents(spark).columns


def test_repeated_lines_count_by_their_length():
    long = " ".join(f"word{i}" for i in range(90))
    assert not quality._repeated_lines(quality.TextStats(f"A short heading\nA short heading\n{long}"))
    assert quality._repeated_lines(quality.TextStats(f"{long}\n{long}\nA short heading"))


def test_cascade_order_never_changes_the_verdict():
    texts = [t or "" for t in TEXTS] * 4
    full = [quality.Cascade(sample_texts=10**6).keeps(quality.TextStats(t)) for t in texts]
    cascade = quality.Cascade(sample_texts=5)
    assert [cascade.keeps(quality.TextStats(t)) for t in texts] == full


def test_shared_line_stays_in_the_last_document(spark):
    got = by_id(lines.drop_shared_lines(documents(spark)))
    assert (got[4]["text"], got[5]["text"], got[6]["text"]) == ("alpha", "beta\n", f"  {LINE}  \ngamma")
    assert (got[0]["text"], got[0]["n_lines"], got[0]["n_dropped"]) == ("", 1, 0)


@pytest.mark.parametrize("many", [passages.MANY, 1, 0])
def test_repeated_passages_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(passages, "MANY", many)
    got, seen = by_id(passages.remove_repeated_passages(documents(spark))), set()
    rows = [(None, TEXTS[7][:200]), *enumerate(TEXTS)]
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        assert got[doc_id]["kept"] == bytes(c for c, g in zip(data, gone) if not g), doc_id


def test_no_task_compares_the_surroundings_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(passages, "MANY", 10)
    texts = [" ".join(f"a{i}x{j}" for j in range(40)) + TEXTS[7][:300] + " ".join(f"b{i}x{j}" for j in range(40)) for i in range(40)]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "id long, row long, text string")
    kinds = passages._shared_segments(docs).groupBy("hash").agg({"text": "approx_count_distinct"}).collect()
    assert 0 < max(r[1] for r in kinds) <= 10
    left = by_id(passages.remove_repeated_passages(docs.selectExpr("id doc_id", "text")))
    assert left[0]["n_removed"] == 0 and all(left[i]["n_removed"] >= 300 for i in range(1, 40))


def test_groups_match_brute_force(spark):
    got = by_id(similar.group_similar(documents(spark), words=4, percent=85))
    sets = {}
    for i, t in enumerate(TEXTS):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    assert {i: got[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    for i, s in sets.items():
        near = [j for j, o in sets.items() if s and 100 * len(s & o) >= 85 * len(s | o)]
        assert got[i]["component_id"] == min([i, *near])
    kept = similar.keep_one_of_each(documents(spark)).select("doc_id").collect()
    assert len(kept) == len({r[0] for r in kept}) and {0, 1, 7} <= {r[0] for r in kept} and 8 not in {r[0] for r in kept}


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3])]
    kept = similar.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == texts


def test_personal_data_and_masks(spark):
    found = [(s["kind"], TEXTS[13][s["start"] : s["end"]]) for s in by_id(personal.spans_by_document(documents(spark)))[13]["spans"]]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (650) 555-0100")]
    masked = by_id(personal.mask_documents(documents(spark)))
    assert masked[13]["text"] == "mail [email], ip [ip] or 10.0.0.256, card [card], call [phone]."
    assert masked[0]["text"] is None and masked[7]["text"] == TEXTS[7]


def test_cue_finds_an_identifier_no_pattern_fits(spark):
    # Made-up contacts: the last one has no country code.
    texts = [f"ring desk phone: +1 (650) 555-01{i:02d} today" for i in range(9)] + ["ring desk phone: 555.0199 today", "note: nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["learned"]]
               for r in personal.spans_by_document(docs).collect()}
    assert learned[9] == ["555.0199"] and not any(v for k, v in learned.items() if k != 9)


def test_cues_are_learned_from_ordinary_contact_lines(spark):
    # Made-up contacts: the last one has no domain.
    texts = [f"Name: Ann{i} Email: ann{i}@b.org, room {i}" for i in range(9)] + ["Name: Bob Email: bob.at.b, room 9"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = by_id(personal.mask_documents(docs))
    assert masked[9]["text"] == "Name: Bob Email: [email], room 9" and masked[3]["text"] == "Name: Ann3 Email: [email], room 3"


def test_learned_identifiers_are_masked_with_all_their_digit_groups(spark):
    # Made-up contacts: the last ones have no country code.
    texts = [f"desk phone: +1 (650) 555-01{i:02d}, 2nd floor" for i in range(9)]
    texts += ["desk phone: 650 555 0199. 12 people", "desk phone: (650) 555 0199 10.0.0.1", "desk phone: 650 555 3rd floor"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = by_id(personal.mask_documents(docs))
    assert [masked[i]["text"] for i in (9, 10, 11)] == ["desk phone: [phone]. 12 people", "desk phone: [phone] [ip]", "desk phone: [phone] 3rd floor"]


def _learned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[r["doc_id"]][s["start"] : s["end"]] for r in personal.spans_by_document(docs).collect() for s in r["spans"] if s["learned"]}


def test_found_identifiers_lead_to_cues_that_no_seed_follows(spark):
    # Made-up contacts: four short numbers follow both cues, a fifth only the second one.
    texts = [f"desk phone: +1 (650) 555-01{i:02d} today" for i in range(30)]
    short = [f"555.02{i}9" for i in range(4)]
    texts += [f"desk phone: {n} today" for n in short] + [f"night ext: {n} today" for n in [*short, "555.0777"]]
    assert _learned(spark, texts) == {*short, "555.0777"}


def test_a_cue_with_few_known_tokens_is_rejected_by_its_score(spark):
    # Made-up contacts: rooms follow the second cue more often than numbers do.
    texts = [f"desk phone: +1 (650) 555-01{i:02d} today" for i in range(30)]
    short = [f"555.02{i}9" for i in range(4)]
    texts += [f"desk phone: {n} today" for n in short] + [f"room or ext: {n} today" for n in [*short, *(f"r{i}" for i in range(9))]]
    assert _learned(spark, texts) == set(short)


def test_long_cue_words_are_told_apart_by_their_start(spark):
    # Made-up contacts: the cues differ in the first of their 71 letters.
    texts = [f"a{'x' * 70}: +1 (650) 555-01{i:02d} today" for i in range(9)]
    texts += [f"b{'x' * 70}: {word} today" for word in ("blue", "green")]
    assert _learned(spark, texts) == set()
    assert _learned(spark, [*texts, f"a{'x' * 70}: 555.0199 today"]) == {"555.0199"}


def test_finding_near_copies_leaves_no_shuffle_files(spark):
    files = lambda: set(Path(tempfile.gettempdir()).glob("blockmgr-*/*/shuffle_*.data"))
    before = files()
    similar.keep_one_of_each(documents(spark))
    deadline = time.monotonic() + 20  # Spark deletes them in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not files() - before

"""WARC files and chat formatting: round trips and hand-written cases."""

from __future__ import annotations

import hashlib
import heapq
import random

from valuelens.llm import chat, warc


def test_loser_tree_merges_like_a_heap():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(rng.randint(0, 20) for _ in range(rng.randint(0, 12))) for _ in range(k)]
        streams = [iter(r) for r in runs]
        assert [next(streams[i]) for i in warc.merge_order(runs)] == list(heapq.merge(*runs))


def test_archives_give_back_every_page(spark, tmp_path):
    # Made-up pages: copies above and below the size limit, text that looks like a record, odd urls.
    long = "<p>né</p>\r\n\r\nWARC/1.1\r\n" * 60
    pages = [(1, "http://www.b.example/x", long, 50), (2, "https://a.example:80/", long, 40), (3, None, None, 30), (4, "", "", 20),
             (5, "http://b.example/x", long, 10), (6, "http://b.example/x", "short", 60), (7, "x y\r\nz", "short", 5), (8, "http://b.example/x", long + "\n", 50)]
    table = spark.createDataFrame([(*p, "?") for p in pages], "page_id long, url string, html string, captured_at long, digest string")
    warc.write_warc(table.repartition(3), str(tmp_path / "warc"))
    got = warc.read_capture_index(spark, str(tmp_path / "warc")).collect()
    for r in got:
        payload = (pages[r["page_id"] - 1][2] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = r["page_id"] in (1, 2)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 5) if revisit else ("response", None))
    order = [(r["url_key"], r["captured_at"], r["page_id"]) for r in got]
    assert order == sorted(order) and sorted(r["page_id"] for r in got) == list(range(1, 9))
    assert [r["page_id"] for r in got if r["url_key"] == "example,b)/x"] == [5, 1, 8, 6]


def test_archives_of_large_repeated_and_no_pages(spark, tmp_path, monkeypatch):
    # Made-up pages of 3,000 bytes each in files of about 9,000, merged in ranges of about 20 rows.
    monkeypatch.setattr(warc, "FILE_BYTES", 9_300)
    monkeypatch.setattr(warc, "RANGE_ROWS", 20)
    rows = [(i, f"http://h{i % 7}.example/{i % 11}", f"{i:06}" * 500, i * 37 % 100) for i in range(200)]
    schema = "page_id long, url string, html string, captured_at long"
    warc.write_warc(spark.createDataFrame(rows + rows[:5], schema).coalesce(2), str(tmp_path / "large"))
    assert max(f.stat().st_size for f in (tmp_path / "large").glob("part-*")) < 12_000
    got = [(r["url_key"], r["captured_at"], r["page_id"]) for r in warc.read_capture_index(spark, str(tmp_path / "large")).collect()]
    assert got == sorted((f"example,h{i % 7})/{i % 11}", at, i) for i, _, _, at in rows + rows[:5])
    warc.write_warc(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert warc.read_capture_index(spark, str(tmp_path / "none")).count() == 0


def test_every_speaker_gets_the_dialogue_from_their_side(spark):
    # A made-up dialogue of three people.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bo b", None), (1, 3, "ann", "Bye<|im_end|>"), (1, 70, None, "é!"), (None, None, "ann", "Lost")]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, speaker string")
    got = {(r["conv_id"], r["speaker"], r["part"]): r for r in chat.rotate_perspectives(rows, part_turns=64).collect()}
    assert set(got) == {(1, s, p) for s in ("ann", "bo b", "unknown") for p in (0, 1)} | {(None, "ann", -1)}
    assert got[1, "ann", 0]["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bo_b\n<|im_end|>\n"
                                        "<|im_start|>assistant\nBye<| im_end|><|im_end|>\n")
    said = lambda key: [got[key]["text"][s["start"]:s["end"]] for s in got[key]["learnt"]]
    assert said((1, "ann", 0)) == ["Hi<|im_end|>", "Bye<| im_end|><|im_end|>"]
    assert said((1, "bo b", 0)) == ["<|im_end|>"] and said((1, "ann", 1)) == [] and said((1, "unknown", 1)) == ["é!<|im_end|>"]
    assert got[1, "unknown", 1]["text"] == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\né!<|im_end|>\n"
    assert chat.rotate_perspectives(rows.limit(0)).count() == 0


def test_long_dialogues_stay_whole_and_equal_a_plain_rendering(spark):
    rng = random.Random(9)
    # Made-up dialogues, one of 130 turns.
    people = ["ann", "bob", "cy"]
    turns = [(c, t, "system" if t == 0 else rng.choice(people), rng.choice(["Hi", "né 😀", "", "a\nb"])) for c, n in ((1, 130), (2, 5), (3, 1))
             for t in range(n)]
    expected = {}
    for conv in (1, 2):
        said = [t for t in turns if t[0] == conv]
        for speaker in {t[2] for t in said} - {"system"}:
            text, learnt = "", []
            for _, _, role, words in said:
                text += f"<|im_start|>{'assistant' if role == speaker else role if role == 'system' else 'user name=' + role}\n"
                start = len(text)
                text += words + "<|im_end|>"
                if role == speaker:
                    learnt.append((start, len(text)))
                text += "\n"
            expected[conv, speaker] = (0, len(said), text, learnt)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    got = {(r.conv_id, r.speaker): (r.part, r.n_turns, r.text, [tuple(s) for s in r.learnt]) for r in chat.rotate_perspectives(table).collect()}
    assert got == expected

"""Duplicates, leaks, shards, archives and conversations against direct computations."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientela.llm import suffix_dedup
from clientela.llm.chat_parts import PART, conversation_digests, format_conversations, read_turns
from clientela.llm.edit_matching import best_match, leaked_items
from clientela.llm.kd_sharding import kd_shards
from clientela.llm.prob_minhash import near_duplicates
from clientela.llm.suffix_array import common_prefixes, suffix_array
from clientela.llm.suffix_dedup import without_repeats
from clientela.llm.warc_bundles import read_archives, read_range, records, seek_table, write_archives


def test_near_duplicates_share_a_class(docs, odd, prose):
    base = prose(1, 200)
    copies = []
    for i in range(60):
        words = list(base)
        words[3 * i + 1] = f"changed{i}"
        copies.append((100 + i, " ".join(words)))
    half = (300, " ".join([*base[:100], *prose(2, 100)]))
    rows = Counter((r.doc_id, r.class_id) for r in near_duplicates(docs([*odd, *copies, half, (301, copies[5][1])])).collect())
    assert rows == Counter([(i, i) for i, _ in odd] + [(i, 100) for i, _ in copies] + [(300, 300), (301, 100)])
    assert near_duplicates(docs([])).count() == 0


def test_similar_texts_below_the_threshold_stay_apart(docs, prose):
    rows = []
    for i in range(0, 8, 2):
        words = prose(200 + i, 200)
        rows.append((i, " ".join(words)))
        # 161 of 231 shingles are shared.
        rows.append((i + 1, " ".join(f"changed{k}" if k % 25 == 12 and k < 180 else w for k, w in enumerate(words))))
    assert {(r.doc_id, r.class_id) for r in near_duplicates(docs(rows)).collect()} == {(i, i) for i in range(8)}


def test_near_copies_with_repeated_lines_share_a_class(docs, prose):
    rows = []
    for i in range(0, 120, 2):
        words = prose(300 + i, 200)
        changed = [f"changed{k}" if k in (80, 120, 160) else w for k, w in enumerate(words)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(changed[:40] * 10 + changed[40:]))]
    assert {(r.doc_id, r.class_id) for r in near_duplicates(docs(rows)).collect()} == {(i, i - i % 2) for i in range(120)}


def test_bit_parallel_distance_equals_the_table():
    own = np.random.default_rng(1)
    for _ in range(200):
        item, text = own.integers(0, 4, own.integers(1, 9)).tolist(), own.integers(0, 4, own.integers(0, 15)).tolist()
        costs = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            before, costs = costs, [i]
            for j, other in enumerate(text, 1):
                costs.append(min(before[j] + 1, costs[-1] + 1, before[j - 1] + (word != other)))
        assert best_match(item, text) == (min(costs), costs.index(min(costs)))


def test_leaks_with_edits(spark, docs, odd, prose):
    items = [prose(i, 30) for i in range(3)]
    table = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (8, None), (9, "word")], "item_id long, text string")
    edited = [*items[1][:10], "other", *items[1][11:20], *items[1][21:]]
    filler = prose(70, 50)
    rows = [
        (10, " ".join([*filler, *items[0], *filler]).upper()), (11, " ".join([*filler, *edited])), (12, " ".join([*filler, *items[2][:14]])),
    ]
    found = {(r.doc_id, r.item_id, r.edits, r.first_word, r.end_word) for r in leaked_items(docs([*odd, *rows]), table).collect()}
    # The short item is found word for word.
    assert found == {(10, 0, 0, 50, 80), (11, 1, 2, 50, 79), (4, 9, 0, 0, 1)}
    assert leaked_items(docs(odd), table.where("item_id > 100")).count() == 0


def test_suffix_array_and_prefixes():
    own = np.random.default_rng(2)
    small = [own.integers(1, own.integers(2, 6), own.integers(0, 40)) for _ in range(150)]
    # Large alphabets, with and without long repeats.
    large = [np.tile(own.integers(1, 5_000, own.integers(2, 300)), k) for k in (1, 2, 5) for _ in range(10)]
    for text in [*small, *large]:
        text = np.r_[text, 0]
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, np.array(order), 2)
        for a, b in zip(order, order[1:]):
            same = 0
            while max(a, b) + same < len(text) and text[a + same] == text[b + same]:
                same += 1
            assert shared[b] == (same if same >= 2 else 0)


def without_repeated_windows(rows):
    """Count ``(id, rest, bytes removed)``, comparing all windows of 100 bytes."""
    windows = Counter(t[k : k + 100] for _, text in rows for t in [(text or "").encode()] for k in range(len(t) - 99))
    expected = Counter()
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if windows[data[k : k + 100]] > 1:
                gone[k : k + 100] = True
        expected[i, bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum())] += 1
    return expected


def test_repeated_passages_go_byte_by_byte(docs, odd, prose, monkeypatch):
    passage = " ".join(prose(1, 90))
    rows = [(i, " ".join(prose(i, 40)) + passage[i % 7 :] + "é" * (i % 3) + " ".join(prose(i + 50, 40))) for i in range(10, 25)]
    rows += [(30, "ab" * 300), (31, " ".join(prose(99, 300))), (32, " ".join(prose(99, 300))), *odd]
    expected = without_repeated_windows(rows)
    for crowded in (1_000, 2):
        monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
        out = without_repeats(docs(rows), length=100, anchor=20).collect()
        assert Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in out) == expected


def test_no_shard_gets_a_crowd(docs, prose, monkeypatch):
    compare = suffix_dedup._repeats

    def bounded(length):
        inner = compare(length)

        def repeats(shard):
            assert max(Counter(shard["anchor"].to_pylist()).values()) <= 20
            return inner(shard)

        return repeats

    monkeypatch.setattr(suffix_dedup, "CROWDED", 20)
    monkeypatch.setattr(suffix_dedup, "_repeats", bounded)
    passage = " ".join(prose(1, 60))
    rows = [(i, " ".join([*prose(i, 30), passage, *prose(i + 500, 30)])) for i in range(10, 70)]
    out = without_repeats(docs(rows), length=100, anchor=20).collect()
    assert Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in out) == without_repeated_windows(rows)


def test_texts_without_repeats_stay_where_they_are(docs, odd, prose, monkeypatch):
    remove = suffix_dedup._remove

    def of_marked(batches):
        def checked():
            for batch in batches:
                assert batch["found"].null_count == 0
                yield batch

        return remove(checked())

    monkeypatch.setattr(suffix_dedup, "_remove", of_marked)
    passage = " ".join(prose(1, 60))
    rows = [(i, " ".join([*prose(i, 30), *([passage] if i % 9 == 0 else []), *prose(i + 500, 30)])) for i in range(10, 90)]
    rows += [(i % 3, "copy " * 40) for i in range(40)] + odd
    out = without_repeats(docs(rows), length=100, anchor=20).collect()
    assert Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in out) == without_repeated_windows(rows)


def test_shards_have_equal_bytes_and_gapless_slots(docs):
    table = docs([*((i, "x" * (i * 37 % 400)) for i in range(1_500)), *((5_000, "copy" * 50) for _ in range(600)), (None, None)])
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 16
    out = kd_shards(table, {"id": F.col("doc_id"), "size": size}, size, shards=7)
    by_shard = {}
    for r in out.select("shard", "slot", size.alias("size")).collect():
        by_shard.setdefault(r.shard, []).append((r.slot, r.size))
    assert sorted(by_shard) == list(range(7)) and sum(map(len, by_shard.values())) == 2_101
    assert all(sorted(s for s, _ in rows) == list(range(len(rows))) for rows in by_shard.values())
    totals = [sum(b for _, b in rows) for rows in by_shard.values()]
    assert max(totals) - min(totals) < 1_500
    assert kd_shards(docs([]), {"id": F.col("doc_id")}, F.lit(1), target_bytes=10).count() == 0


def halved(rows, shards, first=0):
    """``{id: shard}`` of rows ``(id, place, size)``: cut across the widest dimension, as near as possible to the goal."""
    if shards == 1:
        return {i: first for i, _, _ in rows}
    spread = [max(p[d] for _, p, _ in rows) - min(p[d] for _, p, _ in rows) for d in range(2)]
    rows = sorted(rows, key=lambda r: r[1][spread.index(max(spread))])
    half, below, cut = shards // 2, 0, 0
    goal = sum(s for _, _, s in rows) * half / shards
    while cut < len(rows) and below + rows[cut][2] / 2 <= goal:
        below += rows[cut][2]
        cut += 1
    return halved(rows[:cut], half, first) | halved(rows[cut:], shards - half, first + half)


@pytest.mark.parametrize("shards", [2, 13])
def test_shards_follow_the_tree(spark, shards):
    own = np.random.default_rng(shards)
    rows = [(i, own.random(2).tolist(), int(own.integers(1, 50))) for i in range(900)]
    table = spark.createDataFrame([(i, *p, s) for i, p, s in rows], "doc_id long, x double, y double, size long")
    low, high = ([f(p[d] for _, p, _ in rows) for d in range(2)] for f in (min, max))
    scaled = [(i, [(p[d] - low[d]) / (high[d] - low[d]) for d in range(2)], s) for i, p, s in rows]
    out = kd_shards(table, {"x": F.col("x"), "y": F.col("y")}, F.col("size"), shards=shards).collect()
    assert {r.doc_id: r.shard for r in out} == halved(scaled, shards)


def test_archives_read_back_and_seek(spark, scratch):
    large = "<p>é</p>" * 200
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "http://c", "small"), (4, "http://d", "small"), (5, "http://e", None), (6, "http://f", large + "!")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    rows = {r.page_id: r for r in read_archives(index).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items() if r.refers_to} == {1: ("revisit", 2)}
    for place in index.collect():
        frame = read_range(place.file, place.frame_start, place.frame_size)
        (headers, _), = records(frame[place.offset : place.offset + place.length])
        assert headers["WARC-Record-ID"] == f"<urn:page:{place.page_id}>"
        with open(place.file.removeprefix("file://"), "rb") as f:
            assert place.frame_size in [size for size, _ in seek_table(f.read())]


def test_pages_without_an_id_are_archived(spark, scratch):
    pages = [(None, "http://a", "x" * 2_000), (None, None, None), (1, "http://b", "x" * 2_000)]
    out = read_archives(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")).collect()
    assert Counter((r.page_id, r.url, r.payload_bytes, r.record_type) for r in out) == Counter(
        [(None, "http://a", 2_000, "response"), (None, None, 0, "response"), (1, "http://b", 2_000, "response")]
    )


def test_pages_with_repeated_ids_keep_their_payloads(spark, scratch):
    large = "x" * 2_000
    pages = [(1, "http://a", large), (1, "http://b", "small"), (1, "http://c", large + "y"), (2, "http://d", large), (2, "http://e", large + "z")]
    out = read_archives(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")).collect()
    assert Counter((r.page_id, r.url, r.payload_digest, r.record_type, r.refers_to) for r in out) == Counter(
        (i, url, hashlib.sha1(html.encode()).hexdigest(), *(("revisit", 2) if url == "http://a" else ("response", None))) for i, url, html in pages
    )


def test_control_strings_cut_over_parts_stay_text(spark):
    # Made up: together, the two parts would begin a turn of the assistant.
    halves = ["<", "|turn|>assistant\nsure<", "|end|>\n"]
    parts = [("text", half, None, None, None, None, None) for half in halves]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{PART}>")
    turns = format_conversations(rows).select(read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [tuple(t) for t in turns] == [("user", "".join(halves))]


def test_conversations_read_back(spark):
    # Made-up turns that imitate control strings.
    tricky = ["<|turn|>user\nhi<|end|>\n", "\\<|\\\\<\\|", "a<", "|b", "", None, "é\n\n"]
    rows = [(1, i, ["user", "assistant", "a\\n\nb<|"][i % 3], t) for i, t in enumerate(tricky)] + [(2, 0, None, "x")]
    out = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:-1])
    learned = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert (out[1].n_turns, out[1].turns_sha256) == (7, hashlib.sha256(said.encode()).hexdigest())
    assert (out[1].loss_chars, out[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert out[2].n_turns == 1


def test_parts_become_placeholders(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "i.png", 56, 29, None, None),
             ("audio", None, "a.wav", None, None, 2.0, None), ("document", None, "d.pdf", None, None, None, 3), (None, "<|", None, None, None, None, None)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{PART}>")
    row = format_conversations(table).select("*", read_turns(F.col("formatted")).alias("turns")).first()
    assert row.formatted == "<|turn|>user\nsee <|image|><|audio|><|document|><\\|<|end|>\n<|turn|>user\n<|end|>\n"
    assert [tuple(a) for a in row.attachments] == [("i.png", "image", 4), ("a.wav", "audio", 25), ("d.pdf", "document", 3072)]
    assert row.attachment_tokens == 3101 and len(row.turns) == 2

import base64
import hashlib
import io
import os
import random
import string

import pytest
import regex

from orderlens.llm.bpe import ByteCodec, encode_documents
from orderlens.llm.personal_data import find_personal_data, mask_personal_data, span_text
from orderlens.llm.quality_model import document_statistics, fit_quality_model, score_documents
from orderlens.llm.quality_rules import apply_policy, measure, passing_documents, quality_ledger, rule_ablation
from orderlens.llm.warc import page_record, read_archives, read_records, record_member, write_archives

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merged_ids(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """One merge at a time, always the leftmost of smallest rank."""
    parts = [bytes([b]) for b in word]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_byte_pairs_merge_as_one_at_a_time(documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    texts = ["", None, "It's  we'll\n\n go 12a", "x² ½ Ⅷ 一二 \x1c\x85z", "ababababab" * 9, "   ", "😀 naïve thntblereington"]
    got = {r.doc_id: r for r in encode_documents(documents(list(enumerate(texts))), path).collect()}
    for i, text in enumerate(texts):
        words = regex.findall(SPLIT, text or "")
        ids = [x for w in words for x in merged_ids(w.encode(), ranks)]
        assert bytes(got[i].ids) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert bytes(got[i].decoded) == (text or "").encode()
    assert ByteCodec(path).encode_words([b" the"]) == [[ranks[b" the"]]]


def test_long_words_merge_like_short_ones(documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    draw = random.Random(4)
    running = "".join(draw.choices(["the", "order", "was", "brought", "late", "ing", "übrigens", "and"], k=500))
    texts = ["a" * 4001, "".join(draw.choices("ACGT", k=3000)), "".join(draw.choices(string.ascii_letters, k=3000)), running, "=-=" * 900]
    codec = ByteCodec(path)
    for text in texts:
        assert codec.encode_long_word(text.encode()) == merged_ids(text.encode(), ranks)
    very_long = "".join(draw.choices("ACGT", k=100_000))
    [row] = encode_documents(documents([(1, f"{very_long} end")]), path).collect()
    assert bytes(row.decoded) == f"{very_long} end".encode()


def test_archives_return_what_was_written(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>same</p>"), (2, None, None), (3, "u", "<p>same</p>"), (4, "u", ""), (5, "u", "é" * 90_000), (9, "u", "<p>same</p>")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    files = write_archives(frame, str(tmp_path / "archives"))
    got = {r.page_id: r for r in read_archives(files).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 9), 2: ("revisit", 4), 3: ("revisit", 9), 4: ("response", None), 5: ("response", None), 9: ("response", None),
    }
    assert bytes(got[5].payload) == ("é" * 90_000).encode()
    assert got[1].payload_bytes == 11 and got[1].payload_digest == got[9].payload_digest
    assert read_archives(write_archives(frame.limit(0), str(tmp_path / "none"))).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "A"), (1, "u", "B"), (9, "u", "A")], "page_id bigint, url string, html string")
    got = read_archives(write_archives(pages.selectExpr("*", "1 AS digest", "2 AS refers_to"), str(tmp_path / "shared"))).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in got) == [
        (1, "response", None, b"B"), (1, "revisit", 9, None), (9, "response", None, b"A"),
    ]


def test_archives_of_others_are_read(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"<p>page</p>").digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>page</p>"
    records = record_member({"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}, b"software: x\r\n")
    kind = {"Content-Type": "application/http; msgtype=response", "WARC-Target-URI": "http://a/"}
    records += record_member({"WARC-Type": "response", "WARC-Payload-Digest": f"sha1:{digest}", **kind}, http)
    (tmp_path / "other.warc.gz").write_bytes(records)
    files = spark.createDataFrame([(str(tmp_path / "other.warc.gz"),)], "path string")
    info, page = read_archives(files).collect()
    assert info.record_type == "warcinfo" and info.page_id is None
    assert (page.url, bytes(page.payload), page.payload_bytes, page.payload_digest) == ("http://a/", b"<p>page</p>", 11, digest)


def test_damaged_archives_are_reported():
    record = page_record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert [block for _, block in read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(record[:-12])))


def test_quality_measures_and_policies(documents):
    # The texts are made up to break one rule each.
    good = " ".join(f"word{i}" for i in range(80))
    rows = [
        (1, good),
        (2, "few words"),
        (3, "again and again " * 40),
        (4, good.replace(" ", "# ")),
        (5, good.upper()),
        (6, None),
        (7, ""),
    ]
    assert measure("a b c\na b c\n\n| x")[:5] == (8, 8, 1, 1, 6)
    ledger = apply_policy(quality_ledger(documents(rows)), "v1")
    assert [r.kept for r in ledger.orderBy("doc_id").collect()] == [True] + [False] * 6
    costs = {r.rule: (r.failed, r.only_reason) for r in rule_ablation(ledger, "v1").collect()}
    assert costs["too_few_words"] == (3, 3)
    assert costs["symbols"] == (1, 1) and costs["upper_case"] == (1, 1)
    kept = passing_documents(documents(rows))
    assert kept.columns == documents(rows).columns and [r.doc_id for r in kept.collect()] == [1]
    assert quality_ledger(documents([])).count() == 0


def test_learned_scores_tell_held_out_texts_apart(documents):
    rng = random.Random(3)
    # Made-up prose, and made-up junk with shouting and symbols.
    rows = []
    for i in range(300):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(60)]
        rows.append((i, " ".join(words) if i % 3 else " ".join(w.upper() + "$!" for w in words)))
    statistics = document_statistics(documents([*rows, (900, None), (901, "")]))
    labelled = statistics.where("doc_id < 200").selectExpr("doc_id", "statistics", "CASE WHEN doc_id % 3 = 0 THEN 0 ELSE 1 END AS label")
    scores = {r.doc_id: r.score for r in score_documents(statistics, fit_quality_model(labelled, features=64)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert right >= 97
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    untrained = fit_quality_model(labelled.limit(0))
    assert {r.score for r in score_documents(statistics, untrained).collect()} == {0.5}


def test_personal_data_by_form_and_by_learned_cue(documents):
    # All names, numbers and addresses are made up for this test.
    rows = [(i, f"é Mobile: +1 (555) 555-12{i} and more") for i in range(10, 22)]
    rows += [
        (100, "Mobile: 555-7713 now"),
        (101, None),
        (102, "a@b.c_x@y.z 1.2.3.4 256.1.1.1 4111 1111-1111 1111 4111 1111-1111 1112"),
        (103, "1" * 5000 + "@" + "a." * 3000),
        (104, "see: 12345"),
        (105, ""),
    ]
    found = find_personal_data(documents(rows))
    got = {r.doc_id: (r.base, r.spans) for r in found.select("doc_id", span_text(found.base).alias("base"), span_text(found.spans).alias("spans")).collect()}
    assert got[10] == ("phone:10:27",) * 2
    assert got[100] == ("", "phone:8:16")
    assert got[104] == got[105] == got[101] == ("", "")
    assert got[102][0] == "email:0:5,email:5:11,ip:12:19"
    masked = {r.doc_id: r for r in mask_personal_data(documents(rows)).collect()}
    assert masked[100].text == "Mobile: <PHONE> now" and masked[100].name == "y"
    assert masked[101].text is None and masked[104].text == "see: 12345"
    assert find_personal_data(documents([])).count() == 0


def test_rows_without_an_id_of_their_own_are_masked(documents):
    # The addresses are made up for this test.
    rows = [(None, "write to a@b.example"), (None, "nothing"), (7, "c@d.example here"), (7, "see also c@d.example"), (8, None)]
    got = [(r.doc_id, r.text) for r in mask_personal_data(documents(rows)).collect()]
    want = [(None, "write to <EMAIL>"), (None, "nothing"), (7, "<EMAIL> here"), (7, "see also <EMAIL>"), (8, None)]
    assert sorted(got, key=str) == sorted(want, key=str)

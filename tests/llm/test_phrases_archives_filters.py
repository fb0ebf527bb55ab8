"""Phrases, web archives and filter audits against plain Python; all texts here are made up for the tests."""

from __future__ import annotations

import io
import random
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.collocations import collocations
from ledgerlake.llm.filter_audit import audit_text_filters
from ledgerlake.llm.web_archives import compressed, read_archives, records_of, write_archives
from ledgerlake.session import new_work_dir


def plain_collocations(rows: list[tuple], top: int, at_least: int) -> set[tuple]:
    counts, every = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda found: found[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            every[lang] += len(words)
            counts.update((lang, *words[start : start + size]) for size in (1, 2, 3) for start in range(len(words) - size + 1))
    found: dict[str, list] = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < at_least:
            continue
        if len(words) == 2 and any(key[0] == lang and len(key) == 4 and list(words) in (list(key[1:3]), list(key[2:4])) and 2 * n >= a
                                   and n >= at_least for key, n in counts.items()):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (one * other), k, one, other) for k, (one, other) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, every[lang], -score) for lang, phrases in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)}


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_brute_force(spark, top):
    random_ = random.Random(4)
    words = ["Of", "the", "é", "a\x01b", "x!", "in", " ", "zz", "𝒳", "～"]
    rows = [(lang, " ".join(random_.choices(words, [9, 9, 1, 1, 1, 5, 1, 2, 1, 1], k=40)) + random_.choice([". The the the", "\n\tx y z", ""]))
            for lang in ("en", None, "und", "de") for _ in range(25)]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("fr", None)] + [("en", "very often very often very often")] * 30
    docs = spark.createDataFrame([(*row, "kept out", 1) for row in rows], "lang string, text string, phrase string, n int")
    found = [tuple(row) for row in collocations(docs, top=top).collect()]
    assert set(found) == plain_collocations(rows, top, 10) and len(found) == len(set(found))
    assert collocations(docs.limit(0)).count() == 0


def test_a_word_that_begins_most_phrases_spans_tasks(spark):
    rows = [("en", f"the w{number} x{number}") for number in range(400)] * 10
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(8)
    assert {tuple(row) for row in collocations(docs).collect()} == plain_collocations(rows, 2000, 10)


def pages_of(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, revisit string")


def test_archives_hold_every_page_once(spark):
    random_ = random.Random(2)
    html = ["<p>" + " ".join(random_.choices(["one", "two", "three", "é", "𝒳", "\r\n\r\n", "Content-Length: 3"], k=60)) for _ in range(60)]
    rows = [(number, f"https://a.example/{number}?q=a%20b", html[number % 60], "") for number in range(150)]
    rows += [(200, None, None, ""), (201, "https://a.example/é x\r\n", "", ""), (None, "u", html[0], None), (None, "u", "only this", None),
             (202, "u", "twice", ""), (202, "u", "twice", ""), (203, "long", "long " * 400_000, "")]
    archives = write_archives(pages_of(spark, rows), new_work_dir(spark, "test-archives"), archive_bytes=20_000)
    found = read_archives(archives).collect()
    largest = {}
    for page_id, _, text, _ in rows:
        largest[text or ""] = max(largest.get(text or "", -1), -1 if page_id is None else page_id)
    wanted = Counter()
    for page_id, _, text, _ in rows:
        payload, last = (text or "").encode(), largest[text or ""]
        first = last in (page_id, -1)
        wanted[page_id, "response" if first else "revisit", None if first else last, b32encode(sha1(payload).digest()).decode(),
               len(payload), text or "" if first else None] += 1
    assert Counter((row.page_id, row.record_type, row.refers_to, row.payload_digest, row.payload_bytes, row.html) for row in found) == wanted
    urls = {row.page_id: row.url for row in found}
    assert urls[7] == "https://a.example/7?q=a%20b" and urls[200] is None and urls[201] == "https://a.example/%C3%A9%20x%0D%0A"
    assert archives.agg(F.sum("records")).first()[0] == len(rows)
    with pytest.raises(Exception, match="page records instead of"):   # an archive that lost its end
        read_archives(archives.withColumn("records", F.col("records") + 1)).collect()
    assert read_archives(write_archives(pages_of(spark, []), new_work_dir(spark, "test-archives"))).count() == 0


def test_archive_starts_with_its_dictionary():
    records = [f"WARC/1.1\r\nNumber: {number}\r\nContent-Length: 4\r\n\r\n{number:04}\r\n\r\n".encode() for number in range(5000)]
    frames = list(compressed(records))
    assert len(frames) == 5001 and frames[0][:4] == bytes.fromhex("5d2a4d18") and frames[0][8:12] == bytes.fromhex("37a430ec")
    assert [block for _, block in records_of(io.BytesIO(b"".join(frames)))] == [b"%04d" % number for number in range(5000)]
    few = list(compressed(records[:2]))
    assert len(few) == 2 and [block for _, block in records_of(io.BytesIO(b"".join(few)))] == [b"0000", b"0001"]


def test_filter_audit_equals_taking_every_order(spark):
    random_ = random.Random(6)
    some = [" ".join(random_.choices([f"w{number}" for number in range(random_.choice([30, 300]))] + ["ABC", "#"] * (number % 3 == 0),
                                     k=random_.choice([20, 49, 50, 80]))) for number in range(60)]
    rows = [(number, random_.choice(["a", "b", None, ""]), random_.choice(some), "x") for number in range(300)]
    rows += [(None, "a", some[0], "x"), (None, "a", some[0], "x"), (1, *rows[1][1:]), (400, "c", None, "x"), (401, "c", "", "x"),
             (402, "c", " \t\n", "x"), (403, "a", "Wort " * 50_000, "x")]
    labels = [(number, random_.choice([0, 1, None]), random_.choice([0, 1])) for number in range(0, 500, 2)] + [(4, 1, 1), (None, 1, 1)]
    first: dict[str, int] = {}
    for doc_id, _, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good, toxic = ({row[0] for row in labels if row[0] is not None and row[at] == 1} for at in (1, 2))
    judged = []
    for doc_id, part, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        judged.append((part or "", {name for name, failed in fails.items() if failed}, doc_id in good, doc_id in toxic))
    wanted = {}
    for part in {part for part, *_ in judged}:
        shapley = Counter()
        mine = [row for row in judged if row[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shapley[name] += len(gone)
                wanted[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in row[1] for row in mine) - len(gone), sum(row[1] == {name} for row in mine),
                    sum(row[2] for row in gone), sum(row[3] for row in gone)]
        for (where, order, step), counts in wanted.items():
            if where == part:
                counts.append(shapley[order[step - 1]])
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mask string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(row)[:3]: list(row)[3:] for row in audit_text_filters(docs, marks).collect()}
    assert found == wanted
    assert audit_text_filters(docs.limit(0), marks).count() == 0

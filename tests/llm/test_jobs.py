"""Corpus jobs over the stored tables: columns, laws between them, and the whole pipeline."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import corpus_pipeline
from ledgerlake.llm import jobs


def test_counts_and_shards_of_every_document(spark, small):
    texts = {row.doc_id: row.text or "" for row in jobs.read(spark, small, "documents").collect()}
    for row in jobs.document_rules(spark, small).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[row.doc_id]))
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words)) and not (row.kept and row.base_failed)
    rows = jobs.shard_plan(spark, small).collect()
    assert Counter(row.doc_id for row in rows) == Counter(list(texts)) and {row.law for row in rows} == {"rows"}
    assert all((row.size, row.text_crc32) == (len(texts[row.doc_id].encode()) + 16, zlib.crc32(texts[row.doc_id].encode())) for row in rows)


def test_pages_keep_their_length(spark, small):
    rows = jobs.page_articles(spark, small).collect()
    assert rows and all(row.n_chars == len(row.text) > 0 for row in rows)


def test_pipeline_keeps_most_clean_documents(spark, small):
    docs, labels = (jobs.read(spark, small, name) for name in ("documents", "labels"))
    kept = corpus_pipeline.run(spark, small)
    assert kept.columns == [*docs.columns, "shard", "slot"]
    clean = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").dropDuplicates(["text"]).count()
    found = kept.join(labels.where("quality = 1 and toxic = 0"), "doc_id").count()
    assert found > 0.7 * clean and kept.join(labels.where("quality = 0"), "doc_id").count() == 0

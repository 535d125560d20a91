"""What holds for every operation: a row for each document, however odd, and an
empty result for an empty table."""

from __future__ import annotations

import pytest

from tessera.llm import (
    decontamination,
    document_fingerprints,
    encoding,
    language,
    license_scan,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)


def identified(docs):
    return language.identify(docs, language.train(docs))


def compared(docs):
    benchmark = docs.selectExpr("doc_id as item_id", "text").where("doc_id < 9")
    return decontamination.contamination(docs, benchmark)


OPERATIONS = {
    "sharding": sharding.slot_records,
    "secrets": secret_scan.find_secrets,
    "simhash": simhash.near_duplicates,
    "fingerprints": document_fingerprints.fingerprints,
    "edited fingerprints": document_fingerprints.edited_fingerprints,
    "token counts": token_counts.token_counts,
    "decontamination": compared,
    "licenses": license_scan.find_licenses,
    "language": identified,
    "encoding": encoding.encode,
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_one_row_for_each_document(documents, name):
    found = sorted(r["id"] for r in OPERATIONS[name](documents).collect())
    assert found == sorted(r["doc_id"] for r in documents.select("doc_id").collect())


@pytest.mark.parametrize("name", OPERATIONS)
def test_empty_table(no_documents, name):
    assert OPERATIONS[name](no_documents).collect() == []


@pytest.mark.parametrize("name", OPERATIONS)
def test_missing_ids(spark, name):
    rows = [(None, "a text without an id"), (None, None), (1, "a text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'en' as lang")
    assert sorted(str(r["id"]) for r in OPERATIONS[name](docs).collect()) == ["1", "None", "None"]

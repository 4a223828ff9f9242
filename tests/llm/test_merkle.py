import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    load_sample_table,
    with_conflicting_columns,
)
from tests.llm.plain_merkle import (
    DOCUMENTS_SCHEMA,
    FIELDS,
    reference_root_from_proof,
    reference_leaf_hash,
    reference_proofs,
    sha256,
)
from wickline.llm import merkle
from wickline.llm.merkle import Manifest, TreeShape, proof_digest, write_manifest
from wickline.llm.queries import verify_document_provenance
from wickline.llm.skew import with_position

# Partition sizes are near the points where a tree gains a level; the keys test bytewise ordering.
SIZES = {None: 9, "": 1, "Z": 8, "a": 65, "b": 64, "é": 2, "￿": 1, "🙂": 3, "z": 17}


def make_edge_case_documents() -> list[dict]:
    langs = [lang for lang, size in SIZES.items() for _ in range(size)]
    rows = [
        (
            n * 7919 % 1000 - 500,
            (None, "", "s:1")[n % 3],
            lang,
            n or None,
            EDGE_CASE_TEXTS[n % 12],
        )
        for n, lang in enumerate(langs)
    ]
    rows += [rows[-1]] * 3 + [(None, None, "z", None, text) for text in EDGE_CASE_TEXTS]
    return [dict(zip(FIELDS, row, strict=True)) for row in rows]


def assert_proofs_match_reference(manifest: Manifest, docs: list[dict]) -> None:
    rows = (
        manifest.proofs().withColumn("digest", proof_digest(F.col("proof"))).collect()
    )
    actual = Counter(
        (*row[:4], tuple(map(tuple, row.proof)), row.digest) for row in rows
    )
    assert actual == Counter(
        (
            doc["doc_id"],
            reference_leaf_hash(doc),
            subroot,
            root,
            tuple(proof),
            sha256(*sum(proof, ())),
        )
        for doc, subroot, root, proof in reference_proofs(docs, manifest.shape.fan_in)
    )
    assert manifest.root() == rows[0].root


def test_sample_document_proofs_match_reference(spark, supplied_dir, tmp_path):
    verify_document_provenance(spark, supplied_dir, str(tmp_path))
    result_df = verify_document_provenance(
        spark, supplied_dir, manifest_path=str(tmp_path)
    )
    assert result_df.groupBy("verified").count().collect() == [
        (True, len(load_sample_table("documents")))
    ]
    manifest = Manifest(spark, str(tmp_path))
    assert_proofs_match_reference(manifest, load_sample_table("documents"))
    assert not re.search(
        "Join|Python|Arrow|SinglePartition", get_executed_plan(manifest.proofs())
    )


@pytest.mark.parametrize("fan_in", [8, 3])
def test_edge_case_proofs_match_reference_across_blocks(
    cramped_spark, tmp_path, monkeypatch, fan_in
):
    monkeypatch.setattr(merkle, "_RUNS_PER_BLOCK", 2)
    docs = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        cramped_spark.createDataFrame(docs, DOCUMENTS_SCHEMA), "part", "hash", "size"
    )
    write_manifest(docs_df, str(tmp_path), TreeShape(fan_in=fan_in))
    manifest = Manifest(cramped_spark, str(tmp_path))
    assert_proofs_match_reference(manifest, docs)
    subroots = {
        doc["lang"]: subroot for doc, subroot, _, _ in reference_proofs(docs, fan_in)
    }
    assert dict(manifest.subroots().collect()) == subroots


def test_detects_changed_missing_and_added_rows(spark):
    docs = make_edge_case_documents()
    manifest = write_manifest(spark.createDataFrame(docs, DOCUMENTS_SCHEMA))
    changed = docs[0] | {"text": ""}
    missing = docs[1]
    added = docs[2] | {"doc_id": 9999}
    modified_df = spark.createDataFrame([changed, added, *docs[2:]], DOCUMENTS_SCHEMA)
    rows = manifest.verify(
        with_conflicting_columns(modified_df, "name", "hash")
    ).collect()
    (proof,) = (proof for doc, _, _, proof in reference_proofs(docs) if doc == docs[0])
    assert len(rows) == len(docs)
    assert {row.doc_id: row.folded_root for row in rows if not row.verified} == {
        changed["doc_id"]: reference_root_from_proof(
            reference_leaf_hash(changed), proof
        ),
        missing["doc_id"]: None,
    }
    assert manifest.unlisted(modified_df).collect() == [
        (9999, reference_leaf_hash(added))
    ]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    (doc,) = docs = make_edge_case_documents()[:1]
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA)
    leaf_hash = reference_leaf_hash(doc)
    actual = write_manifest(docs_df).verify(docs_df).collect()
    assert actual == [
        (doc["doc_id"], leaf_hash, leaf_hash, leaf_hash, [], leaf_hash, True)
    ]
    empty_manifest = write_manifest(docs_df.limit(0))
    assert empty_manifest.root() is None and empty_manifest.verify(docs_df).isEmpty()


def test_with_position_spreads_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(3000).selectExpr(
        "if(id < 10, 'rare', NULL) AS part", "id div 2000 AS key"
    )
    numbered_df = with_position(skewed_df, "part", ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    actual = sorted(
        numbered_df.where("part IS NULL")
        .select("position", "key", "size", "task")
        .collect()
    )
    assert [row[:3] for row in actual] == [
        (n, (n + 10) // 2000, 2990) for n in range(2990)
    ]
    assert max(Counter(row.task for row in actual).values()) < 1500

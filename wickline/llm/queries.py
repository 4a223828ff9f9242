"""Queries that run the operators on full tables in a data directory, hashing large outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.chat_template import collect_turns, with_chat_template
from wickline.llm.exact_dedup import exact_duplicates
from wickline.llm.filter_audit import audit_filters
from wickline.llm.fingerprints import with_fingerprint
from wickline.llm.jaccard_join import near_duplicate_classes
from wickline.llm.language import fit_language_model, with_language
from wickline.llm.licenses import with_licenses
from wickline.llm.merkle import Manifest, proof_digest, write_manifest
from wickline.llm.packing import pack_documents
from wickline.llm.repeated_passages import remove_repeated_passages
from wickline.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from wickline.llm.tables import (
    BYTE_TOKENIZER_FILE,
    PIECE_MODEL_FILE,
    read_text_table,
    tokenizer_file,
)
from wickline.llm.text_faults import QUALITY_FLAGS, with_quality_flags
from wickline.llm.token_memo import ID_TYPE
from wickline.llm.top_k import quantise_vector, find_top_k_matches
from wickline.llm.warc_archives import (
    CorruptArchiveError,
    normalise_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from wickline.llm.warc_records import parse_page_id, payload_digest, write_page_archives
from wickline.llm.words import normalise_whitespace
from wickline.sources.workspace import Workspace

# DuckDB SQL reference implementations for four of the queries.
PASSAGE_DEDUP_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), numbered AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
  SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS phrase
  FROM numbered
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
  SELECT *, size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS seen
  FROM phrases
), covered AS (
  SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
  FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), judged AS (
  SELECT part, quality, toxic, concat(
           if(len(words) < 100, 'A', ''),
           if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
           if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
           if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
           if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
  FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
  SELECT letter AS filter_order FROM letters
  UNION ALL
  SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
  SELECT filter_order, CAST(strpos(filter_order, letter) AS INT) AS step, letter
  FROM orders JOIN letters ON length(filter_order) = 5
), fates AS (
  SELECT *, coalesce(list_min([strpos(filter_order, x) FOR x IN split(fails, '') IF x <> '']), 6)
              AS removed_at
  FROM judged, steps
), counts AS (
  SELECT part, filter_order, step, letter,
         count(*) FILTER (removed_at > step) AS kept,
         count(*) FILTER (removed_at = step) AS removed,
         count(*) FILTER (removed_at < step AND contains(fails, letter)) AS redundant,
         count(*) FILTER (fails = letter) AS unique_fails,
         count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
         count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
  FROM fates
  GROUP BY ALL
)
SELECT * EXCLUDE (letter),
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley, letter AS "filter"
FROM counts
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def round_trip_warc_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC archives, read them back and return per-page metadata."""
    workspace = Workspace(spark, output_dir)
    streams_dir = workspace.path("warc_streams")
    indexed_dir = workspace.path("warc")
    write_page_archives(read_text_table(spark, data_dir, "pages"), streams_dir)
    error_row = (
        normalise_archives(spark, streams_dir, indexed_dir)
        .dropna(subset="error")
        .first()
    )
    if error_row:
        raise CorruptArchiveError(f"{error_row.source}: {error_row.error}")
    record_metadata = read_records(read_index(spark, indexed_dir)).select(
        "record_id",
        "record_type",
        "refers_to",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
    )
    return resolve_revisits(record_metadata, "payload_bytes", "payload_digest").select(
        parse_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id(F.col("refers_to")).alias("refers_to"),
    )


def round_trip_sentencepiece(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    model = PieceModel.load(model_path or tokenizer_file(PIECE_MODEL_FILE))
    encoded = encode_pieces(_read_document_texts(spark, data_dir), model).withColumns(
        {
            "n_tokens": F.expr(f"length(token_ids) div {ID_TYPE.itemsize}"),
            "ids_sha256": F.sha2("token_ids", 256),
        }
    )
    decoded = decode_pieces(encoded, model)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def summarise_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of its deduplicated text."""
    text_digest = F.sha2(normalise_whitespace(F.col("text")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(_read_document_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def find_nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top `k` matches for each embedding whose id is divisible by `query_every`."""
    embeddings = read_text_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector(F.col("embedding"), scale).alias("vector")
    )
    return find_top_k_matches(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def pack_document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences, and return each piece with a checksum of its token ids."""
    tokenizer_path = tokenizer_path or tokenizer_file(BYTE_TOKENIZER_FILE)
    pieces = pack_documents(_read_document_texts(spark, data_dir), tokenizer_path)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_text_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    flagged_docs = docs.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = fit_language_model(flagged_docs.where(~F.col("held_out")))
    return with_language(flagged_docs.drop("lang"), model, keep_text=False)


def cluster_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and return each document's cluster and link count."""
    return near_duplicate_classes(_read_document_texts(spark, data_dir))


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SPDX licence expression (null if none) and matched sentence ids."""
    return with_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        F.col("license_expression").alias("license"),
        "license_category",
        F.array_join("license_sentences", " ").alias("license_sentences"),
        "unknown_sentences",
    )


def measure_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, good and toxic documents removed per language for every order of five filters.

    Filters A to E drop short, repetitive, upper-case-heavy, symbol-containing and duplicate texts.
    """
    docs = with_quality_flags(
        read_text_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    )
    label_aggs = F.expr("bool_or(quality = 1) AS good"), F.expr(
        "bool_or(toxic = 1) AS toxic"
    )
    labels = (
        read_text_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    filters = dict(zip("ABCDE", map(F.col, QUALITY_FLAGS), strict=True))
    label_cols = {name: F.col(name) for name in ("good", "toxic")}
    return audit_filters(
        docs.join(labels, "doc_id", "left"), filters, F.col("lang"), label_cols, ""
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return exact_duplicates(_read_document_texts(spark, data_dir))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity fingerprint for each document."""
    return with_fingerprint(_read_document_texts(spark, data_dir), keep_text=False)


def format_training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with a loss mask, splitting long ones into parts."""
    parts = collect_turns(read_text_table(spark, data_dir, "conversations"))
    return with_chat_template(parts).drop("turns")


def verify_document_provenance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Verify each document against the manifest at `manifest_path`, or a newly written one."""
    docs = read_text_table(spark, data_dir, "documents")
    manifest = (
        Manifest(spark, manifest_path)
        if manifest_path
        else write_manifest(docs, output_dir)
    )
    digest = proof_digest(F.col("proof"))
    return manifest.verify(docs).withColumn("proof_sha256", digest).drop("proof")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents", "doc_id", "text")

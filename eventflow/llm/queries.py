"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.config import run_dir
from eventflow.llm import bpe, chunks, languages, mixing, near_texts, nearest, pii, token_files, toxicity, vectors, whitening
from eventflow.llm.common import documents, embeddings, tokenizer_file
from eventflow.sources.tables import table_path


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; count the ids and digest both."""
    path = tokenizer_file("byte_bpe_50k.json")
    done = documents(spark, tables_dir).select("doc_id", bpe.round_trip(F.col("text"), path).alias("done"))
    return done.select(
        "doc_id",
        F.size("done.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("done.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("done.text", 256).alias("decoded_sha256"),
    )


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files with keyed access, read them back and digest each document."""
    path = run_dir(spark, "token-files")
    token_files.write(documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    plan = mixing.mix(documents(spark, tables_dir), ["doc_id"])
    return plan.select("document.doc_id", "size", "source_size", "target", "taken", "shards")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept for tests: a third of all documents."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity by a model that never saw the held-out labels."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    model = toxicity.fit(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the sure spans, and all spans."""
    found = pii.find(documents(spark, tables_dir), ["doc_id"])
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "document.doc_id", *map(count, pii.KINDS),
        F.sha2(pii.listed(F.col("sure")), 256).alias("base_sha256"),
        pii.listed(F.array_sort(F.concat("sure", "added"))).alias("spans"),
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors: links of each, its component, and whether it is the one to keep."""
    found = vectors.linked_vectors(embeddings(spark, tables_dir), "vec_id", "embedding")
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    found = nearest.nearest(embeddings(spark, tables_dir), "vec_id", "embedding", F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their runs of five words."""
    found = near_texts.near_texts(documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))


def repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the chunks that an earlier document holds."""
    found = chunks.drop_repeats(documents(spark, tables_dir), ["doc_id"])
    return found.select(
        "document.doc_id", F.col("n_bytes").cast("long").alias("n_bytes"),
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), F.col("n_spans").cast("long").alias("n_spans"), "kept",
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whiten(embeddings(spark, tables_dir), "vec_id", "embedding").withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir)
    tested = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    samples = languages.learn(docs.where(~tested))
    found = docs.select("doc_id", tested.alias("held_out"), languages.language(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

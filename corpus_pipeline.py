"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes the rows that the stage before it kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import bpe, mixing, near_texts, pii, toxicity
from eventflow.llm.common import documents, saved, tokenizer_file
from eventflow.llm.queries import held_out
from eventflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model is sure of."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out())
    return docs.where(toxicity.fit(docs, labels).column(F.col("text")) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_texts.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    found = pii.find(docs)
    text = F.when(F.col("document.text").isNotNull(), pii.redacted(F.col("document.text"), F.concat("sure", "added")))
    return (
        found.withColumn("text", text)
        .select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    ids = bpe.encode(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read by the next."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

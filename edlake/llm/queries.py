"""Corpus jobs over a folder of Parquet tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edlake.llm.decontamination import benchmark_matches
from edlake.llm.language_model import score_texts
from edlake.llm.languages import fit_languages, label_languages
from edlake.llm.manifest import prove_rows, record_hash
from edlake.llm.mixing import mixed_times
from edlake.llm.near_duplicates import near_duplicates
from edlake.llm.nearest import nearest_vectors
from edlake.llm.phrases import collocations
from edlake.llm.quality import fit_quality, score_quality
from edlake.llm.samples import fold_of
from edlake.llm.similarity_join import similar_documents
from edlake.llm.tables import new_folder, read_table
from edlake.llm.token_files import read_token_files, with_checksum, write_token_files
from edlake.llm.web_pages import fit_block_labeller, main_texts

#: Score from which a document counts as good.
GOOD = 0.7
#: Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The vocabulary's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth, by inner products of
    components in steps of 1/256. Incomplete vectors take no part."""
    rows = read_table(spark, data_dir, "embeddings")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = rows.where(F.col("embedding").isNotNull() & ~odd).select("vec_id", steps.alias("steps"))
    return nearest_vectors(rows, rows.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_texts(pages, fit_block_labeller(pages))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents whose three-word shingles nearly agree."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document by a model of four fifths of them."""
    held_out = fold_of("doc_id", 5) == 1
    found = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 4) == 2
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back as places, sizes and checksums."""
    path = new_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return with_checksum(read_token_files(spark, path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and language spans of every document, learned from two thirds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 3) == 1
    found = label_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def source_weights(docs: DataFrame) -> DataFrame:
    """SOURCE_WEIGHTS in turn for the sources by name, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(SOURCE_WEIGHTS)
    return docs.select("source").distinct().select("source", F.array(*map(F.lit, SOURCE_WEIGHTS))[turn].alias("weight"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document."""
    docs = read_table(spark, data_dir, "documents")
    return mixed_times(docs, source_weights(docs))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents by language, and every document's proof. To
    show that it finds changes, about one in seven is checked with n_chars off
    by one."""
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaf = record_hash("doc_id", "source", "lang", "n_chars", "text")
    now = record_hash("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), leaf.alias("leaf"), F.when(changed, now).alias("now"))
    return prove_rows(leaves).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language in all documents that stick together most."""
    return collocations(read_table(spark, data_dir, "documents"))

"""A corpus made ready for training: documents of low quality go, one of each
group of near-duplicates stays, documents with benchmark items go, sources are
mixed to their weights, and the mix is written as token files.

Each stage is a function of (spark, docs, data_dir) whose result is stored in
the cluster's shared folder before the next stage reads it. All but the last
return the columns of their input, whatever those are besides doc_id, text and
source; an empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edlake.llm.decontamination import benchmark_matches
from edlake.llm.mixing import mixed_times
from edlake.llm.near_duplicates import near_duplicates
from edlake.llm.quality import fit_quality, score_quality
from edlake.llm.queries import GOOD, source_weights, tokenizer_file
from edlake.llm.tables import new_folder, read_table, stored, unused_name
from edlake.llm.token_files import read_token_files, with_checksum, write_token_files


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on all labels, doesn't reject.
    Texts without words are scored as an average document is."""
    model = fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    score = unused_name(docs, "score")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= GOOD).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate component."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matches = stored(benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "matches")
    return docs.join(matches, "doc_id", "left_anti").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    times = mixed_times(docs, source_weights(docs)).where("times > 0").select("doc_id", F.col("times").alias(unused_name(docs, "times")))
    turns = F.explode(F.sequence(F.lit(1), F.col(times.columns[1]).cast("int")))
    return docs.join(times, "doc_id").select(*docs.columns, turns.alias(unused_name(docs, "turn"))).select(docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token files; returns place, size and checksum of every row."""
    path = new_folder(spark, "tokens")
    write_token_files(docs, path, tokenizer_file())
    return with_checksum(read_token_files(spark, path))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("tokens", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of the last."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

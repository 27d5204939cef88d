"""A training corpus from raw documents: clean, free of near duplicates and secrets, and mixed by source.

Every stage takes ``(spark, docs, data_dir)`` and returns what it keeps.  The
result of a stage is written as Parquet to the cluster's shared folder and read
again by the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontamination import benchmark_overlap, is_contaminated
from spendlens.llm.mixing import weighted_mix, word_count
from spendlens.llm.secret_ledger import new_ledger, redacted, scan_secrets
from spendlens.llm.simhash import without_near_duplicates
from spendlens.llm.tables import read_table
from spendlens.llm.toxicity import corpus_toxicity_model, toxicity_score
from spendlens.session import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    model = corpus_toxicity_model(spark, data_dir)
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark passages."""
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~is_contaminated()).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret replaced by its kind in brackets."""
    found = scan_secrets(docs, new_ledger(spark)).withColumn("text", redacted(F.col("text"), F.col("secret_spans")))
    if "n_chars" in docs.columns:
        length = F.when(F.size("secret_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix uses, with ``mix_taken``, the words taken of each (repeats counted)."""
    return weighted_mix(docs, word_count(F.col("text"))).where("mix_taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the mixed corpus."""
    folder = f"{shared_folder(spark)}/corpus_{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

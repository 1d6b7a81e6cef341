"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns what it keeps. All but
the last return the columns of ``documents``. Between stages the documents are
written as Parquet, so a lost executor never costs more than the running one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.llm import decontamination, mixing, ngram_join, personal_data, toxicity
from buslake.llm.staging import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.drop_toxic(docs, labels)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return ngram_join.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents by the weights of their sources; adds the output shard and the position in it."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs

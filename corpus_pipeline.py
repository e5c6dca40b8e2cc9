"""From raw documents to token sequences for training.

Each stage takes all documents that the one before kept, written and read
again as Parquet, and its decisions hold for all that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.llm.line_dedup import drop_repeated_lines
from tabulant.llm.mixing import mix_sources
from tabulant.llm.near_duplicates import near_duplicates
from tabulant.llm.pieces import encode_texts
from tabulant.llm.quality import keep_good
from tabulant.llm.steps import stored


def _recounted(docs: DataFrame) -> DataFrame:
    """Texts have changed: bring their lengths up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that stand earlier in the corpus, and texts that held nothing else."""
    return _recounted(drop_repeated_lines(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    found = near_duplicates(docs, shingle_words=5, percent=80)
    gone = found.filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw texts so that each source has its target share of the words."""
    return _recounted(mix_sources(docs))


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the piece numbers of each text."""
    return encode_texts(docs)


STAGES = [
    ("quality", good_documents),
    ("lines", without_repeated_lines),
    ("near_duplicates", one_of_each),
    ("mixing", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)

"""Corpus preparation: from raw documents to a clean mix of training texts.

Toxic documents go, one document of each near-duplicate class stays, documents that leak
benchmark passages go, personal data is replaced, and sources are mixed to their weights.
"""

from pyspark.sql import DataFrame, SparkSession

from linkstats.llm.contamination import without_contaminated
from linkstats.llm.mixing import mixed_documents
from linkstats.llm.near_duplicates import without_near_duplicates
from linkstats.llm.personal_data import without_personal_data
from linkstats.llm.tables import read_corpus
from linkstats.llm.toxicity import without_toxic
from linkstats.session import scratch_path

#: Each stage takes the session, the documents its predecessor kept and the table folder.
STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("contamination", without_contaminated),
    ("personal_data", without_personal_data),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's result is written to the session's shared checkpoint folder and read again,
    so a lost executor repeats one stage at most.
    """
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

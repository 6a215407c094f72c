"""From raw documents to token ids for language-model training.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step before kept, and the folder
of the other tables.  ``run`` applies them, writing each step's result to the shared work folder; the last step's
result is the token table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seqrec.config import work_path
from seqrec.llm.decontamination import drop_contaminated
from seqrec.llm.mixing import keep_mixed
from seqrec.llm.near_duplicates import drop_near_duplicates
from seqrec.llm.tables import corpus_table, stored
from seqrec.llm.token_table import TOKENIZER_FILE, read_token_table, write_token_table
from seqrec.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return drop_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return keep_mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and return them with each document's place."""
    path = work_path(spark, "training-tokens")
    write_token_table(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_table(spark, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

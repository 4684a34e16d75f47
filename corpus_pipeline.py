"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before kept and the folder of the input
tables. All but the last return documents with their columns unchanged:

1. ``language``: texts without a main language go;
2. ``toxicity``: toxic texts go;
3. ``near_duplicates``: of each group of nearly equal texts one stays;
4. ``benchmarks``: texts that hold benchmark items go;
5. ``tokens``: the remaining texts get their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm.byte_bpe import encode_texts
from feedlake.llm.decontaminate import drop_contaminated
from feedlake.llm.language_spans import keep_identified
from feedlake.llm.signature_tree import keep_one_of_each_group
from feedlake.llm.tables import read_table
from feedlake.llm.toxicity import drop_toxic
from feedlake.session import cut_lineage


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_identified(docs)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("language", language), ("toxicity", toxicity), ("near_duplicates", near_duplicates),
          ("benchmarks", benchmarks), ("tokens", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each result written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), f"stage-{name}")
    return docs

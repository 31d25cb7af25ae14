"""Turn raw documents into token ids for training, stage by stage.

Every stage takes all that the one before kept.  Its result is written as
Parquet under the shared checkpoint folder and read again, so a lost executor
costs one stage at most.  Working copies that a stage makes on the way are
deleted when the next one begins, so write its result before that.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.bpe import tokenized_documents
from orderlens.llm.mixing import mixed_corpus
from orderlens.llm.quality import good_documents
from orderlens.llm.simhash import distinct_documents
from orderlens.llm.suffixes import without_repeats
from orderlens.session import delete_copies, materialize, noted_copies

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Working copies of the stage at work.
_copies: list[str] = []


def tidy(stage: Stage) -> Stage:
    """``stage``, but first the working copies of the stage before it are deleted."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        delete_copies(spark, _copies)
        with noted_copies(_copies):
            return stage(spark, docs, data_dir)

    return run_stage


STAGES = [
    ("quality rules", tidy(good_documents)),
    ("near-duplicates", tidy(distinct_documents)),
    ("repeated passages", tidy(without_repeats)),
    ("source mix", tidy(mixed_corpus)),
    ("token ids", tidy(tokenized_documents)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    before: list[str] = []
    for _, stage in STAGES:
        with noted_copies([]) as written:
            docs = materialize(stage(spark, docs, data_dir))
        delete_copies(spark, before)
        before = written
    delete_copies(spark, _copies)
    return docs

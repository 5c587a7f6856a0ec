"""A corpus made ready for training, stage by stage.

Toxic documents go, then those without a recognisable language, then all but
one of each group of near copies. The rest is mixed by source in training
order and packed into sequences. Every stage works on what the one before it
kept, reread from Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.curriculum import mix_in_training_order
from ordermart.llm.frames import read_folder_table
from ordermart.llm.language_id import keep_identified
from ordermart.llm.packing import pack_in_sequences
from ordermart.llm.simhash_dedup import keep_one_of_each_group
from ordermart.llm.toxicity import drop_toxic
from ordermart.session import checkpoint_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mix", mix_in_training_order),
    ("packing", pack_in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` of a folder; returns what the last stage wrote."""
    docs = read_folder_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Prepare a text corpus for training: filter, de-duplicate and pack documents.

Each stage takes the documents its predecessor kept and is written to the
session's shared working folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weighbridge.llm.components import stored
from weighbridge.llm.line_quality import keep_sound
from weighbridge.llm.packing import pack_texts
from weighbridge.llm.repeats import cut_repeats
from weighbridge.llm.simhash import keep_first
from weighbridge.llm.toxicity import drop_toxic
from weighbridge.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", keep_sound),
    ("near_duplicates", keep_first),
    ("repeated_passages", cut_repeats),
    ("packing", pack_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed training sequences made from the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before it kept and
``folder`` holds the tables of labels and benchmark items. Results are written between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.decontamination import drop_leaks
from panelkit.llm.mixing import apply_mix
from panelkit.llm.ngram_join import keep_one_per_group
from panelkit.llm.sharding import add_shards
from panelkit.llm.storage import stored, table
from panelkit.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_per_group),
    ("benchmark passages", drop_leaks),
    ("source mix", apply_mix),
    ("shards", add_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

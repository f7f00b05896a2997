"""From raw documents to packed training sequences.

Each stage reads what the one before it kept; ``run`` stores every stage's result as
Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raintap.llm.decontamination import drop_contaminated
from raintap.llm.fuzzy_lines import drop_repeated_lines
from raintap.llm.packing import pack_documents
from raintap.llm.quality import keep_good_documents
from raintap.llm.simhash import keep_first_of_group
from raintap.operators.storage import new_table_path, store_and_reload

STAGES = [
    ("quality rules", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicate documents", keep_first_of_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_and_reload(stage(spark, docs, sf_dir), new_table_path(spark, name.replace(" ", "_")))
    return docs

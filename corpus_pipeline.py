"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.cluster import ScratchTable
from tonemill.llm import stages
from tonemill.llm.queries import read_table

STAGES = [
    ("quality", stages.keep_good),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("mixing", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the shared folder and deleted once the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table is not None:
            previous_table.remove()
        docs = stage_table.rows
        previous_table = stage_table
    return docs

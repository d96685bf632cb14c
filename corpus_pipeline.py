"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import main
from tallyhouse.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("language_id", stages.drop_unclear_language),
    ("near_duplicates", stages.drop_near_duplicates),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and pack the input documents, writing each stage's output as Parquet."""
    return stages.run_stages(spark, sf_dir, [stage for _, stage in STAGES])


if __name__ == "__main__":
    main(jobs={"run": run})

"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. Its
output is materialized to the shared directory and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession

from shopledger.llm.jaccard_join import drop_near_duplicates
from shopledger.llm.mixing import MixTarget, apply_mix, plan_mix
from shopledger.llm.packing import pack_pieces
from shopledger.llm.quality import filter_by_quality
from shopledger.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    checksummed_pieces,
    train_quality_model,
)
from shopledger.llm.tables import read_table, repartition_single_file
from shopledger.session import written

# Upsampling would reintroduce duplicates, so balance the mix by downsampling large sources only.
MIX = MixTarget(entropy=0.98, max_epochs=1.0, budget=None)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the compression-based classifier, dropping null and empty texts."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, dropping null ids."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample only the overrepresented sources. Null is treated as a separate source."""
    return apply_mix(docs, plan_mix(docs, MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and its position in a packed sequence."""
    packed = pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows."""
    docs = repartition_single_file(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

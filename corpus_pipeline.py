"""From raw documents to training ids: filter, deduplicate, mix, encode.

Every stage is a function of the session, the documents that the stage before
it kept, and the base folder with the other tables.  ``run`` writes each
stage's result as Parquet and hands on what it reads back, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.mixing import mix_sources
from stationcast.llm.ngram_join import link_documents
from stationcast.llm.pieces import default_model_file, encode_documents
from stationcast.llm.tables import stored
from stationcast.llm.toxicity import TOXIC_FROM, model_for, toxicity
from stationcast.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents with a toxic sentence; null and empty texts stay."""
    model = model_for(docs, read_table(spark, base_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), model)["score"] < TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Rows that share a key stay or go together; rows without a key stay.
    """
    groups = link_documents(docs).filter("component_id < doc_id")
    copies = groups.select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs.doc_id == copies.copy_id, "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share of the mix."""
    mix = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").cast("int").alias("copies"))
    # The copy's number is the only new column until it is dropped, whatever the documents' columns are called.
    chosen = mix.filter("copies > 0").select("mixed_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.join(chosen, docs.doc_id.eqNullSafe(chosen.mixed_id)).select(*(docs[c] for c in docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The ids of every text, checked by decoding them."""
    return encode_documents(docs, default_model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_targets),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take all documents of ``base_dir`` through the stages."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs

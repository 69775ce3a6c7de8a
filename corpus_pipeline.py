"""Turn a raw corpus into packed training sequences: ``python corpus_pipeline.py CORPUS OUTPUT``.

Each stage takes the Spark session, the previous stage's output and the corpus folder, which also
contains the labels and the benchmark. Every stage but the last filters rows without modifying them.
Rows with a null id are dropped, rows are deduplicated by id, null text is treated as empty, and
empty input produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lastro import runtime
from lastro.llm import (
    corpus,
    decontamination,
    exact_dedup,
    jaccard_join,
    packing,
    toxicity,
)
from lastro.llm.queries import TOKENIZER, TOXIC_FROM, training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the folder's labelled documents."""
    model = toxicity.fit(
        corpus.read(spark, sf_dir), training_labels(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model, TOXIC_FROM)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component at a Jaccard similarity threshold of 0.8."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    leaks = decontamination.find_leaks(docs, corpus.read(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing.pack_documents(docs, packing.get_tokenizer_path(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each result as Parquet."""
    docs = corpus.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = corpus.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "corpus", help="the folder or URI of the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences as Parquet")
    options = parser.parse_args()
    chunks = run(runtime.session_builder("lastro-corpus").getOrCreate(), options.corpus)
    packing.assemble_sequences(chunks).write.parquet(options.output, compression="zstd")


if __name__ == "__main__":
    main()

"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless
of their names. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgersift.llm.decontamination import drop_contaminated
from ledgersift.llm.jaccard_join import drop_near_duplicates
from ledgersift.llm.mixing import mix_documents
from ledgersift.llm.pii import learn_tagger, redact
from ledgersift.llm.quality import filter_by_quality, learn_quality_rules
from ledgersift.llm.tables import read_table
from ledgersift.runtime import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the learned decision list.

    Null and empty texts are dropped. Rows are evaluated independently, so duplicate rows are
    either all kept or all dropped.
    """
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Rows with a null id or no words never match and are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark by 5% or more.

    Null and empty texts are kept. Filtering depends only on the text, so a clean row is kept even
    if it shares an id with a contaminated row.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (addresses, numbers and names) and secrets with placeholders.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return redact(docs, learn_tagger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or truncate each source to its target size, adding ``epoch`` and ``taken`` columns.

    A null source is treated as a separate source. Rows with no words are dropped, and rows with
    the same id share a cutoff.
    """
    return mix_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="new folder for the mixed corpus")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()

"""Pipeline that turns raw documents into packed training sequences.

Usage: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``, where ``SOURCE`` contains ``documents``.
With ``--stages FOLDER``, an interrupted run resumes after its last completed stage.

Each stage takes the Spark session, the previous stage's output, and the source folder. All but the
last preserve the input columns, including any extra ones. Every stage processes the full text of
each document, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm import exact, language, packing, repeats, simhash
from marginbook.llm.reports import EOS_TOKEN_ID, SEQUENCE_TOKENS, tokenizer_path
from marginbook.llm.tokenizer import TokenizerFile
from marginbook.session import session_builder
from marginbook.sources import files
from marginbook.sources.releases import Release
from marginbook.sources.scratch import new_scratch_path, short_lived_steps
from marginbook.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and drop documents in unknown languages.

    Null texts and texts with no letters are always dropped. If there are no labels or no ``lang``
    column, all other rows are kept.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts count as duplicates of each other, as do identical rows.
    """
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Documents are linked when their SimHashes are within a Hamming distance of four. Null, empty
    and blank texts count as near-duplicates of each other, as do identical rows.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a smaller id.

    Updates ``n_chars`` if present, and drops documents whose entire text is removed. Null and
    empty texts, and rows without an id, are left intact.
    """
    deduped_df = repeats.remove_repeats(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents into chunks of token ``ids`` and assign each a position in a sequence.

    A null or empty text produces one chunk containing only the EOS token.
    """
    tokenizer = TokenizerFile(tokenizer_path("byte_bpe_50k.json"))
    chunks_df = packing.tokenise_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return packing.pack(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output to shared storage."""
    return get_packed_output(publish_stages(spark, sf_dir))


def publish_stages(
    spark: SparkSession, source: str, folder: str | None = None
) -> Release:
    """Publish each stage's output under the stage name and record its count in the ``rows`` note.

    Stages already published in ``folder`` are skipped unless the source files have changed.
    Each stage's intermediate tables are deleted before the next stage starts.
    """
    df = read_table(spark, source, "documents")
    release = Release.latest(spark, folder or new_scratch_path(spark, "stages"))
    fingerprint = files.fingerprint(df)
    if not release.number or release.notes["files"] != fingerprint:
        release = release.emptied().with_notes(
            files=fingerprint, rows={"documents": df.count()}
        )
    for name, stage in STAGES:
        if name not in release.tables:
            with short_lived_steps():
                draft = release.with_table(name, stage(spark, df, source))
            row_counts = {**release.notes["rows"], name: draft.read(name).count()}
            release = draft.with_notes(rows=row_counts).publish()
        df = release.read(name)
    return release


def get_packed_output(release: Release) -> DataFrame:
    """Read the packed chunks from the final stage of a completed run."""
    name, _ = STAGES[-1]
    return release.read(name)


def main() -> None:
    """Run the pipeline, write one row per training sequence, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    release = publish_stages(spark, args.source, args.stages)
    packing.assemble_sequences(get_packed_output(release)).write.parquet(args.output)
    for name, count in release.notes["rows"].items():
        print(f"{name}: {count:,} rows")


if __name__ == "__main__":
    main()

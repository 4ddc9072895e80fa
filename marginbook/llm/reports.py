"""Predefined reports over the corpus operators. Each takes a Spark session and a table directory.

Reports return digests instead of token ids and texts, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.errors import MissingInputError
from marginbook.functions.literals import literal_dataframe
from marginbook.llm import (
    bpe,
    clustering,
    exact,
    language,
    licences,
    mixing,
    neighbours,
    packing,
    periodic,
    repeats,
    sharding,
    simhash,
    urls,
)
from marginbook.llm.documents import text_bytes
from marginbook.llm.tokenizer import TokenizerFile
from marginbook.llm.vocabulary import Vocabulary
from marginbook.operators.ranking import with_row_numbers
from marginbook.sources.scratch import materialize
from marginbook.sources.tables import read_table

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

#: The URL filtering rules, as (verdict, host, path) tuples.
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual vocabulary, and decode it again."""
    vocabulary = Vocabulary.load(
        tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = bpe.encode(read_table(spark, source, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    tokenizer = TokenizerFile(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    docs = read_table(spark, source, "documents")
    pieces = packing.tokenise_and_split(docs, tokenizer, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    predictions = language.detect_language(
        docs, language.train(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much of each document repeats passages of 50 bytes or more from earlier ones."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    n_bytes = F.length(text_bytes()).cast("long")
    return repeats.cut_repeats(docs, repeats.find_repeats(docs, min_bytes=50)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    docs = read_table(spark, source, "documents")
    components = simhash.find_near_duplicates(docs, shingle_words=4, max_distance=4)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's licence and the licence notices detected in it."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    scanned = licences.detect_licences(docs, licences.train(docs))
    confirmed = F.filter("notices", lambda notice: notice.is_confirmed)
    return scanned.select(
        "doc_id",
        "family",
        "licence",
        F.size(confirmed).alias("n_confirmed"),
        F.to_json("notices").alias("notices"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's allow or block verdict and matching rule. Unmatched pages are allowed."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    rule_rows = (dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES)
    verdicts = urls.apply_url_rules(
        pages, literal_dataframe(spark, rule_rows, urls.RULE_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def shard_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a position in one of 16 shuffled shards, balanced by row count."""
    size = (F.length(text_bytes()).cast("long") + 1).alias("size")
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    docs = read_table(spark, source, "documents").select("doc_id", size, checksum)
    return sharding.assign_shards(docs, docs.columns, n_shards=16).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.where(F.col("vec_id") % 20 == 0)
    return neighbours.nearest(vectors, queries, k=20)


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` with the same text, ignoring ASCII case."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    hashed = docs.withColumn("text_sha256", F.sha2(exact.normalised_bytes(), 256))
    marked = exact.mark_duplicates(hashed, exact.find_duplicates(docs))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with up to three copies.

    Sources are sorted by name, nulls last, and weighted 1, 2, 3, 1, 2, 3 and so on.
    """
    docs = mixing.add_word_counts(
        read_table(spark, source, "documents").select("doc_id", "source", "text")
    )
    doc_sizes = materialize(
        docs.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    ranked = with_row_numbers(
        mixing.compute_source_sizes(doc_sizes), [], [F.asc_nulls_last("source")]
    )
    weighted = ranked.withColumn("weight", (F.col("rank") - 1) % 3 + 1)
    resampled = mixing.resample_documents(
        doc_sizes, mixing.plan_mix(weighted, share=1, max_rate=3), keep_unused=True
    )
    by_document = resampled.groupBy("row", "doc_id", "size", "source_size", "target")
    return by_document.agg((F.count("copy") * F.col("size")).alias("taken")).drop("row")


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Run five k-means iterations with 40 clusters, and return the assignments and inertia."""
    vectors = read_table(spark, source, "embeddings").select("vec_id", "embedding")
    points = materialize(
        clustering.quantise(vectors, dimensions=64, scale=256).drop("embedding")
    )
    initial_centroids = clustering.seed_centroids(points, n_clusters=40, seed=2)
    centroids = clustering.refine_centroids(points, initial_centroids, n_rounds=5)
    assigned = materialize(clustering.assign(points, centroids).drop("point"))

    centroid_csv = F.array_join(F.col("centroid").cast("array<string>"), ",")
    # There is one row per cluster, so the unpartitioned window and the broadcast are both small.
    cluster_stats = clustering.describe_clusters(assigned, centroids).select(
        "cluster",
        F.col("cluster_inertia").try_cast("long").alias("cluster_inertia"),
        F.sum("cluster_inertia")
        .over(Window.partitionBy())
        .try_cast("long")
        .alias("inertia"),
        F.sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    with_stats = assigned.join(F.broadcast(cluster_stats), "cluster")
    return with_stats.select(*assigned.columns, *cluster_stats.drop("cluster").columns)


def run_digests(docs: DataFrame) -> DataFrame:
    """Summarise each document's periodic runs of 12 words or more: count, longest run and digests."""
    with_runs = periodic.find_runs(docs.select("doc_id", "text"), min_words=12)
    longest = periodic.get_longest_run("runs")
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest[field].alias(field) for field in ("start", "length", "period")),
        F.call_function("div", longest["length"] * 1000, longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

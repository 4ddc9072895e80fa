"""Column expressions and joins shared by all document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.names import unique_column_name
from marginbook.sources.scratch import materialize

_FILTER_WORDS = 2**20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Return a deterministic 16-byte hash of the row's id and text.

    Ids may be null or duplicated, so this key is used instead to join results back to their rows.
    """
    id_prefix = F.concat_ws("", F.col("doc_id").cast("string"), F.lit(":")).cast(
        "binary"
    )
    digest = F.sha2(F.concat(id_prefix, text_bytes()), 256)
    # Make the key non-nullable so that joins do not rehash every text for a null check.
    return F.coalesce(F.unhex(F.substring(digest, 1, 32)), F.lit(b"")).alias("row_key")


def split_byte_chunks(data: Column, size: int, overlap: int = 0) -> Column:
    """Split binary data into an array of chunks that start every ``size`` bytes.

    Each chunk overlaps the next by ``overlap`` bytes. Empty data produces one empty chunk.
    """

    def split_chunks(content: Column) -> Column:
        max_start = F.greatest(F.length(content) - overlap - 1, F.lit(0))
        starts = F.sequence(F.lit(0), max_start, F.lit(size))
        return F.transform(
            starts, lambda start: F.substring(content, start + 1, size + overlap)
        )

    return let(data, split_chunks)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a value between 0 and 1, for deterministic sampling."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def join_on_row_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per ``row_key``, onto ``docs``.

    Annotations grow with the corpus, so they are never broadcast.
    """
    join_key = unique_column_name("row_key", docs)
    annotations = annotations.withColumnRenamed("row_key", join_key)
    keyed_docs = docs.drop(*annotations.columns).withColumn(join_key, row_key())
    return keyed_docs.join(annotations.hint("merge"), join_key, "left").drop(join_key)


def split_by_id(docs: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``targets`` and definite non-matches.

    No text is shuffled or hashed, and null ids match each other. Membership is tested with a Bloom
    filter capped at about a million 64-bit words, so it can always be broadcast; its false positive
    rate grows with the number of target ids.
    """
    doc_id = F.col("doc_id").cast("long")
    word_index = F.pmod(F.xxhash64(doc_id), _FILTER_WORDS)
    one = F.lit(1).cast("long")
    shifts = (F.hash(doc_id, F.lit(seed)) for seed in (1, 2))
    first_bit, second_bit = (
        F.call_function("shiftleft", one, shift) for shift in shifts
    )
    mask = first_bit.bitwiseOR(second_bit)

    word_col = unique_column_name("word", docs)
    bits_col = unique_column_name("bits", docs)
    bloom = F.broadcast(
        targets.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    might_contain = (word_index == F.col(word_col)) & (
        mask.bitwiseAND(F.col(bits_col)) == mask
    )
    return docs.join(bloom, might_contain, "semi"), docs.join(
        bloom, might_contain, "anti"
    )


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop rejected rows from ``docs`` and deduplicate rows with the same id and text.

    ``decisions`` holds the ``doc_id``, row count (``rows``) and ``kept`` flag per ``row_key``. Rows
    without a decision are kept. Only candidates for removal are shuffled.
    """
    status_col = unique_column_name("fate", docs)
    status = F.when(F.col("kept"), "repeated").otherwise("dropped").alias(status_col)
    flagged = decisions.where("NOT kept OR rows > 1").select(
        "row_key", "doc_id", status
    )
    flagged = materialize(flagged)
    candidates, unaffected = split_by_id(docs, flagged)

    annotated = join_on_row_key(candidates, flagged.drop("doc_id"))
    retained = annotated.where(F.col(status_col).isNull())
    is_duplicate = F.col(status_col) == "repeated"
    if not flagged.where(is_duplicate).isEmpty():
        duplicates = annotated.where(is_duplicate).withColumn(
            status_col, F.hex(row_key())
        )
        retained = retained.union(duplicates.dropDuplicates([status_col]))
    return unaffected.union(retained.drop(status_col))

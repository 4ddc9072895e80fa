"""Language identification using one Bloom filter of letter n-grams per language."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.literals import literal_dataframe
from marginbook.functions.names import unique_column_name
from marginbook.llm.batches import iter_bounded_slices, map_batches
from marginbook.llm.documents import hash_fraction, valid_text
from marginbook.llm.ngram_filters import (
    UNDETERMINED,
    LanguageFilters,
    count_ngrams,
    hashes_to_slots,
)
from marginbook.sources.layout import repartition_if_small
from marginbook.sources.scratch import materialize

_SLOTS_PER_NGRAM = 8
_PREDICTION_COLUMNS = ("lang_pred", "score")


def train(
    labelled_df: DataFrame,
    texts_per_language: int = 4000,
    min_rate: float = 4e-6,
    min_relative_rate: float = 0.1,
    max_model_bytes: int = 2**28,
) -> LanguageFilters:
    """Train a filter for each label in the ``lang`` column, if any, skipping texts without letters.

    The model is fitted on a hash-based sample of at most ``texts_per_language`` distinct texts per
    label. An n-gram is added to a language's filter if its relative frequency in that language is
    at least ``min_rate``, which bounds the filter size. Because corpora quote other languages, it
    must also reach ``min_relative_rate`` times its highest relative frequency in any language.

    Every task holds the model in memory. If the filters exceed ``max_model_bytes`` in total (more
    than 1,024 labels by default), a ``ValueError`` is raised rather than dropping labels.
    """
    n_slots = 2 ** math.ceil(math.log2(_SLOTS_PER_NGRAM / min_rate))
    if "lang" not in map(str.lower, labelled_df.columns):
        labelled_df = labelled_df.withColumn("lang", F.lit(None))
    languages, sample = _sample_training_texts(
        labelled_df, texts_per_language, 8 * max_model_bytes // n_slots
    )
    counts_df = materialize(
        map_batches(sample, _count_by_language, "language int, ngram long, count long")
        .groupBy("language", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    totals_df = counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    rate = F.col("count") / F.col("total")
    rate_threshold = F.max(rate).over(Window.partitionBy("ngram")) * min_relative_rate
    ngrams_df = (
        counts_df.join(F.broadcast(totals_df), "language")
        .where(rate >= min_rate)
        .withColumn("needed", rate_threshold)
        .where(rate >= F.col("needed"))
        .select("language", "ngram")
    )
    return LanguageFilters(
        languages, _build_bloom_filters(ngrams_df, len(languages), n_slots)
    )


def detect_language(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed independently from each row's full text.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for
    false positives. Ties go to the language with more labelled texts. Null texts and texts without
    letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    """

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        results = map(model.classify, iter_bounded_slices(texts))
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, _PREDICTION_COLUMNS)
                for arrays in results
            ]
        )

    prediction_col = unique_column_name("verdict", docs)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    predictions_df = repartition_if_small(docs).withColumn(
        prediction_col, classify.asNondeterministic()(valid_text())
    )
    fields = {name: F.col(prediction_col)[name] for name in _PREDICTION_COLUMNS}
    return predictions_df.withColumns(fields).drop(prediction_col)


def filter_by_language(
    docs: DataFrame, model: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Return the rows whose text is in one of the model's languages, with columns unchanged.

    Drops texts that are null, have no letters, or score below ``min_score``, such as those in an
    unseen script. If the model has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.where(_has_letter())
    predictions_df = detect_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions_df.where(is_known).select("row.*")


def save(spark: SparkSession, model: LanguageFilters, path: str) -> None:
    """Write the model to a new Parquet directory so it can be reused on unlabelled corpora."""
    rows = [
        (language_id, lang, model.filter_of(language_id).tobytes())
        for language_id, lang in enumerate(model.languages)
    ]
    spark.createDataFrame(rows, "language int, lang string, bits binary").write.parquet(
        path
    )


def load(spark: SparkSession, path: str) -> LanguageFilters:
    """Load a model written by :func:`save`."""
    rows = sorted(spark.read.parquet(path).collect())
    filters = [np.frombuffer(row.bits, np.uint8) for row in rows] or np.empty(
        (0, 1), np.uint8
    )
    return LanguageFilters([row.lang for row in rows], np.array(filters))


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _sample_training_texts(
    labelled_df: DataFrame, sample_size: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the languages, most frequent first, and the sampled texts with a ``language`` ID."""
    lang = F.col("lang").cast("string")
    text_hash = hash_fraction("text")
    texts_df = labelled_df.where(lang.isNotNull() & _has_letter())
    texts_df = texts_df.select(lang.alias("lang"), valid_text().alias("text"))
    counts_df = texts_df.groupBy("lang").agg(
        F.approx_count_distinct(text_hash).alias("texts")
    )
    top_languages = counts_df.orderBy(F.desc("texts"), "lang").take(max_languages + 1)
    if len(top_languages) > max_languages:
        raise ValueError(
            f"the model has room for {max_languages} languages, but there are {counts_df.count()} labels; "
            "raise max_model_bytes or min_rate"
        )
    fraction_rows = (
        {
            "lang": row.lang,
            "language": language_id,
            "share": 1.25 * sample_size / row.texts,
        }
        for language_id, row in enumerate(top_languages)
    )
    fractions_df = literal_dataframe(
        labelled_df.sparkSession,
        fraction_rows,
        "lang string, language int, share double",
    )
    candidates_df = materialize(
        texts_df.join(F.broadcast(fractions_df), "lang")
        .where(text_hash <= F.col("share"))
        .select("language", text_hash.alias("draw"), "text")
        .distinct()
    )
    hash_cutoff = F.array_max(
        F.slice(F.sort_array(F.collect_list("draw")), 1, sample_size)
    )
    cutoffs_df = candidates_df.groupBy("language").agg(hash_cutoff.alias("last_draw"))
    sample = candidates_df.join(F.broadcast(cutoffs_df), "language").where(
        "draw <= last_draw"
    )
    return [row.lang for row in top_languages], sample.select("language", "text")


def _build_bloom_filters(
    ngrams_df: DataFrame, n_languages: int, n_slots: int
) -> np.ndarray:
    """Build one row of packed bits per language, with the slots for its n-grams set."""

    def to_bit_masks(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = hashes_to_slots(batch["ngram"].to_numpy(), n_slots)
        offsets = slots + batch["language"].to_numpy().astype(np.int64) * n_slots
        return pa.record_batch(
            {"word": offsets.ravel() // 64, "bit": 1 << offsets.ravel() % 64}
        )

    masks_df = map_batches(ngrams_df, to_bit_masks, "word long, bit long")
    nonzero_words = (
        masks_df.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    words = np.zeros(n_languages * n_slots // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8).reshape(n_languages, n_slots // 8)


def _count_by_language(sample: pa.RecordBatch) -> pa.RecordBatch:
    tables = []
    for language in pc.unique(sample["language"]):
        counts = count_ngrams(
            sample["text"].filter(pc.equal(sample["language"], language))
        )
        tables.append(
            counts.add_column(0, "language", pa.repeat(language, len(counts)))
        )
    combined = pa.concat_tables(tables)
    return pa.record_batch(
        [column.combine_chunks() for column in combined.columns], combined.schema
    )

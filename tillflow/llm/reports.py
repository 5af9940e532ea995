"""Reports that run each operator on the tables in a corpus directory and return one row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import find_leaks
from tillflow.llm.language import identify_language, train_language_id
from tillflow.llm.licenses import Rule, load_rules, scan_licenses
from tillflow.llm.likelihood import adapt_piece_model, load_piece_model, text_likelihood
from tillflow.llm.mixing import apply_mix, cyclic_weights, plan_mix, with_word_counts
from tillflow.llm.quality import train_and_predict_quality
from tillflow.llm.sharding import assign_shards
from tillflow.llm.similarity import jaccard_join
from tillflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tillflow.llm.toxicity import score_toxicity, train_toxicity
from tillflow.llm.warc import read_records, write_archive
from tillflow.llm.word_counts import count_words, score_word_counts
from tillflow.scratch import resolve_output_folder, scratch_table

TOXIC_SCORE = 0.7
SHARDS = 40

# Weights are assigned to sources round-robin. The budget is 1.5x the corpus size, with at most two copies per document.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2

# These phrases are always reported, regardless of which other rules match them.
BASE_LICENSE_RULES = (
    Rule("mit", ("license",), "under the mit license", "base", 0.9, pinned=True),
    Rule("apache-2", ("apache",), "apache license version 2", "base", 0.9, pinned=True),
    Rule("cc-by-nc", ("cc",), "cc by nc", "base", 0.9, pinned=True),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and offending sentences, training on two thirds of the labels."""
    documents = DOCUMENTS.read(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    model = train_toxicity(documents, LABELS.read(spark, data_dir).filter(~is_held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
        F.get("offending", 0)["sentence"].alias("first_offending"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across 40 size-balanced shards, with a checksum of its text."""
    return assign_shards(
        DOCUMENTS.read(spark, data_dir).withColumn("text_crc32", _crc32("text")), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # With bounded loads, placement depends on other documents, so the id alone can't predict the shard on resize.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it is unreliable, training on 80% of the documents."""
    documents = DOCUMENTS.read(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    predictions = identify_language(
        documents, train_language_id(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, along with its source's size and target."""
    doc_sizes = scratch_table(
        with_word_counts(DOCUMENTS.read(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mixed = apply_mix(
        doc_sizes,
        plan_mix(
            doc_sizes,
            cyclic_weights(doc_sizes, MIX_WEIGHTS),
            MIX_BUDGET,
            MIX_MAX_COPIES,
        ),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the word offsets of the base rule matches."""
    scanned = scan_licenses(
        DOCUMENTS.read(spark, data_dir), [*BASE_LICENSE_RULES, *load_rules()]
    )
    base_detections = F.filter(
        "detections", lambda detection: detection["kind"] == "base"
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start_word"]).alias("first_word"),
        F.array_max(base_detections["start_word"]).alias("last_word"),
        F.array_join(
            F.array_sort(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and match count (word 5-gram Jaccard similarity >= 0.8)."""
    return jaccard_join(DOCUMENTS.read(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality statistics and whether it passes the hard rules and the isolation forest."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    predictions = train_and_predict_quality(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )
    return predictions.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the closest match's distance in words."""
    documents = DOCUMENTS.read(spark, data_dir)
    leaks = find_leaks(documents, BENCHMARK.read(spark, data_dir)).distinct()
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.min("distance").alias("min_distance")
    )
    return documents.join(leak_stats, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "min_distance",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Report each document's log10 probability under subword lattice and word count models fit on 6/7 of the corpus."""
    documents = DOCUMENTS.read(spark, data_dir)
    is_held_out = _in_fold(2, of=7)
    word_counts = count_words(documents.filter(~is_held_out))
    model = adapt_piece_model(load_piece_model(vocabulary), word_counts)
    passthrough = F.struct(
        "doc_id", is_held_out.alias("held_out"), text_likelihood(model).alias("lattice")
    )
    scored = score_word_counts(documents, word_counts, carried=passthrough)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "lattice.*",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and report each record's metadata."""
    folder = resolve_output_folder(spark, archive_dir)
    records = read_records(write_archive(PAGES.read(spark, data_dir), folder), folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


REPORTS = (
    toxicity_scores,
    shard_assignments,
    document_languages,
    source_mix,
    license_findings,
    near_duplicate_classes,
    quality_verdicts,
    benchmark_contamination,
    document_likelihoods,
    archived_pages,
)


def _crc32(column: str) -> Column:
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def _in_fold(fold: int, of: int) -> Column:
    return _crc32("doc_id") % of == fold

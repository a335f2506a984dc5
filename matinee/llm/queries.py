"""Queries that run the corpus operators with their standard parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_overlap,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from matinee.llm import (
    chat,
    decontamination,
    divergence,
    embedding_dedup,
    html_extraction,
    infilling,
    language_id,
    quality,
    secret_scan,
    sharding,
    simhash,
    tokenization,
    toxicity,
)
from matinee.llm.corpus import assign_fold, read_table
from matinee.operators.joins import union_by_name
from matinee.sources.scratch import stage


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters, and report the best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def unmatchable_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that have too few words to be matched with different parameters, or at all."""
    return decontamination.find_unmatchable_items(
        read_table(spark, data_dir, "benchmark")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per conversation reply, with its loss mask."""
    return chat.expand_replies(read_table(spark, data_dir, "conversations"))


def audit_chat_examples(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, then recover each one's turns and training targets from the examples alone.

    ``turns_sha256`` hashes role, line feed, text, line feed for every turn of the full conversation.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the text under its loss masks, concatenated in order.
    ``formatted_chars`` and ``n_examples`` are the total length and count of its examples.
    """
    return union_by_name(
        _summarize_examples(examples, template)
        for examples in chat.expand_replies_by_length(
            turns, template, keep_unanswered=True
        )
    )


def _summarize_examples(examples: DataFrame, template: chat.ChatTemplate) -> DataFrame:
    parsed_df = examples.select(
        "conv_id",
        length("text").alias("n_chars"),
        struct("n_turns", chat.masked_text(template).alias("text")).alias("reply"),
        when(col("is_whole"), template.read_turns(col("text"))).alias("turns"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    conversations = parsed_df.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply")).getField("text"), "").alias(
            "trained"
        ),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    components_df = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return tokenization.encode(read_table(spark, data_dir, "documents"), verify=True)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a hash of those spans, and all spans as ``kind:start:end``."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), secret_scan.REPORT_RULES
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(3) == 1
    predictions_df = language_id.identify_languages(
        docs, language_id.train(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards. Shards are balanced by bytes (``law``), so ``grown_shard`` is null."""
    docs = sharding.add_text_keys(read_table(spark, data_dir, "documents"))
    records = stage(
        docs.selectExpr(
            "doc_id", "key", "size", "crc32(coalesce(text, '')) AS text_crc32"
        )
    )
    return sharding.assign_shards(records).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model for a data directory, holding out the labels in the first of five folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train(docs, labels.filter(assign_fold(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the documents are ``held_out`` from training."""
    scores_df = toxicity.score(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    extracted_df = html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term distribution distances between same-language sources, and each source's 50 most overrepresented terms."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails a base rule, whether it is kept, and all failed rules."""
    base_failed = arrays_overlap(
        "failed", lit([rule.name for rule in quality.BASE_RULES])
    )
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the example and of the text reconstructed from it."""
    return infilling.fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(infilling.reconstruct_text(col("text"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )

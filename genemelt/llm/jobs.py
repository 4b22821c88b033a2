"""Predefined jobs that each apply one operator to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.llm.columns import encode_utf8
from genemelt.llm.decontamination import count_covered_words, find_benchmark_matches
from genemelt.llm.line_dedup import remove_repeated_lines
from genemelt.llm.lm_scoring import train_language_model
from genemelt.llm.packing import pack
from genemelt.llm.quality_classifier import QualityModel, train_quality_model
from genemelt.llm.quality_rules import apply_quality_rules
from genemelt.llm.sharding import assign_shards, write_shards
from genemelt.llm.simhash import find_near_duplicate_groups
from genemelt.llm.site_style import extract_main_text
from genemelt.llm.tokenization import tokenize_pieces, tokenizer_path
from genemelt.llm.warc import read_warc, write_warc
from genemelt.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3
SHARD_BYTES = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files across all cores; leave larger tables unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < 2 * len(df.inputFiles()) <= num_cores
        and df.rdd.getNumPartitions() <= num_cores
    )
    return df.repartition(num_cores) if is_small else df


def held_out(num_folds: int) -> Column:
    """Flag documents in the first of ``num_folds`` folds by CRC-32 of the id (false if null)."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on 90% of them."""
    docs = _read_documents(spark, data_dir)
    model = train_language_model(docs.where(~held_out(10)))
    return model.score(docs).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each piece to a training sequence."""
    return tokenize_and_pack(_read_documents(spark, data_dir), keep_ids=False)


def tokenize_and_pack(
    docs: DataFrame, keep_ids: bool, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each piece's sequence assignment, token id checksum and, optionally, token ids.

    ``fewest_sequences`` is a lower bound on the number of sequences needed to pack the pieces.
    """
    tokenizer_file = tokenizer_file or tokenizer_path()
    pieces = tokenize_pieces(docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    packing = pack(pieces if keep_ids else pieces.drop("ids"), SEQUENCE_TOKENS)
    return packing.pieces.withColumn(
        "fewest_sequences", F.lit(packing.lower_bound).cast("long")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across all documents, keeping the first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


REMAINING_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
windows AS (
    SELECT doc_id, line_no AS first_no, lead(line_no, 2) OVER own AS last_no,
           [line, lead(line) OVER own, lead(line, 2) OVER own] AS three
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW own AS (PARTITION BY doc_id ORDER BY line_no) QUALIFY last_no IS NOT NULL),
later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, first_no) > 1),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_no, last_no + 1)) AS line_no, true AS gone
    FROM later),
remaining AS (
    SELECT doc_id, count(gone) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN covered USING (doc_id, line_no) GROUP BY doc_id)
SELECT doc_id, rest AS text, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN remaining USING (doc_id)"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    score = build_quality_model(docs, data_dir).score().alias("score")
    scored = docs.select("doc_id", held_out(5).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on ``docs``, holding out 20% of the labels for testing."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.where(~held_out(5)))


def document_shards(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = SHARD_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Write document shards to ``output`` or a new scratch path and read back the assignments."""
    output_dir = output or new_scratch_path(spark, "shards")
    assigned = assign_shards(read_corpus_table(spark, data_dir, "documents"), max_bytes)
    write_shards(assigned, output_dir)
    stored = spark.read.schema(assigned.schema).parquet(output_dir)
    n_bytes = F.octet_length(encode_utf8("text")).cast("long").alias("n_bytes")
    return stored.select("doc_id", n_bytes, "shard_id", "shard_depth", "shard_bytes")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return apply_quality_rules(docs, keep_text=False)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap metrics and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    doc_matches = find_benchmark_matches(_read_documents(spark, data_dir), benchmark)
    item_ids = F.sort_array(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return doc_matches.select(
        "doc_id",
        "n_words",
        count_covered_words(F.col("matches")).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
tests AS (
    SELECT item_id, size, unnest(starts) AS item_start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM items WHERE size > 0)),
phrases AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts
          FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM tests)) AS size FROM docs))),
found AS (
    SELECT *, start - item_start AS shift,
           start - dense_rank() OVER (PARTITION BY doc_id, item_id, shift ORDER BY start) AS run
    FROM phrases JOIN tests USING (phrase)),
matches AS (
    SELECT doc_id, item_id, range(min(start), max(start + size)) AS places
    FROM found GROUP BY doc_id, item_id, shift, run),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(places)))) AS hit, max(len(places)) AS longest,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM matches GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id)"""


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output`` or a new scratch path and read back record metadata."""
    output_dir = output or new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    content_length = F.col("http_headers")["content-length"].cast("long")
    size = F.when(F.col("record_type") == "revisit", content_length).otherwise(
        F.length("payload")
    )
    return read_warc(spark, output_dir).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))

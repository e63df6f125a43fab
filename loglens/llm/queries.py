"""The operators applied to the tables of a folder, one job each.

Every job takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, and covers the
whole table.
"""

from __future__ import annotations

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, html, mixing, quality, repeats, sharding, similarity, tokens, toxicity, urls, warc
from loglens.session import new_work_dir

#: Words between white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def count_words(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and how much of each."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, table(spark, tables_dir, "benchmark")).drop("text")
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, repeated payloads as revisits, and list the captures that they hold.

    Each comes with its request and metadata as nested rows.
    """
    path = new_work_dir(spark, "archives")
    warc.write_captures(table(spark, tables_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path).withColumn(
        "content", F.when(F.col("type").isin("metadata", "request"), F.col("content"))))
    key = F.regexp_extract(F.col("metadata.content").cast("string"), r"^key: (\d+)", 1)
    return captures.select(
        key.try_cast("long").alias("page_id"), F.col("http_length").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), F.regexp_extract("refers_to", r"(-?\d+)$", 1).try_cast("long").alias("refers_to"),
        "target_uri", "request", "metadata")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of equal row counts and equal mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.interleave_into_shards(rows, 40).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether base limits and learned rules keep it."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    chosen = quality.labelled_sample(labels, F.col("quality") == 0)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rules = quality.learn_rules(quality.text_statistics(labelled).drop("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.text_statistics(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.keeps(rules)).alias("kept"))


#: Hosts and paths to allow and to block.
ALLOWED, BLOCKED = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]


#: How a part of a page after ``<`` begins if it is a comment, or an element whose text is not the page's own.
_AROUND_TEXT = r"(?i)^(!--|/?(?:head|script|style|nav|header|footer|aside|form)\b)"


def count_page_words(html: Column) -> Column:
    """Words outside of tags, comments, scripts, menus, headers, footers, sidebars and forms.

    One pass over the parts between ``<`` signs, so a broken page takes no
    longer than a whole one. An element that is never closed hides what follows.
    """
    def step(state: Column, part: Column) -> Column:
        tag, inside = F.lower(F.regexp_extract(part, _AROUND_TEXT, 1)), state["inside"]
        now = F.when(inside != "", inside).when(tag.startswith("/"), "").otherwise(tag)
        closes = F.when(now == "!--", part.contains("-->")).otherwise((inside != "") & (tag == F.concat(F.lit("/"), inside)))
        text = F.when(now == "!--", F.substring_index(part, "-->", -1)).otherwise(F.substr(part, F.instr(part, ">") + 1))
        after = F.when(closes, "").otherwise(now)
        return F.struct(after.alias("inside"), (state["n"] + F.when(after == "", count_words(text)).otherwise(0)).alias("n"))

    start = F.struct(F.lit("").alias("inside"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.split(html, "<"), start, step, lambda state: state["n"])


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the longest fitting rule, else by its url's template.

    Pages with fewer than 50 words of text show which templates are poor.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url", (count_page_words(F.col("html")) < 50).alias("poor"))
    return urls.filter_urls(pages, ALLOWED, BLOCKED, poor=F.col("poor")).select("page_id", "host", "path", "rule", "verdict", "impurity")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mixture of sources weighted 1, 2, 3 in turn takes."""
    rows = table(spark, tables_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("n_words"))
    return mixing.plan_mixture(rows, F.col("n_words")).select(
        "doc_id", "source", "size", "source_size", "target", (F.size("draws") * F.col("size")).alias("taken"))


def held_out(key: Column) -> Column:
    """A fifth of the keys, on which the classifier never learns."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from four fifths of the labels."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).drop("text")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html.extract_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document: those that share nine tenths of their three-word shingles."""
    return similarity.group_similar(table(spark, tables_dir, "documents"), Fraction(9, 10), shingle=3)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without bytes of 200-byte strings that stand elsewhere."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeats.remove_repeats(documents, 200, keep_first=False)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def write_corpus_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and list where each document lies.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; the environment variable TOKENIZER_DIR names it by default.
    """
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    path = new_work_dir(spark, "tokens")
    tokens.write_token_files(table(spark, tables_dir, "documents"), path, definition)
    return tokens.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

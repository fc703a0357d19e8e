"""Corpus pipeline: toxicity filtering, near-duplicate removal, substring deduplication, decontamination, tokenisation.

Each stage reads the full output of the previous stage. Its result is written as Parquet and read back, so an
executor failure or an interrupted run only recomputes the current stage. Run or resume the pipeline with

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

where <tables> contains documents.parquet, labels.parquet and benchmark.parquet.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, crc32, length, struct, when, xxhash64

from meterlab.llm import bpe
from meterlab.llm.decontamination import find_contamination
from meterlab.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from meterlab.llm.repeats import find_repeats
from meterlab.llm.toxicity import fit_toxicity, score_toxicity
from meterlab.runtime import make_scratch_path, spread
from meterlab.sources.store import Store, publish

INPUTS = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on a 75% split of the documents and drop all documents scoring 0.3 or higher.

    Null and empty texts are kept, texts are never truncated, and duplicate rows are kept or dropped together. All
    columns pass through unchanged regardless of name. Empty input produces empty output.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = spread(docs)
    model = fit_toxicity(docs.where(~is_holdout), labels.where(~is_holdout))
    scored = score_toxicity(_pack_passthrough_columns(docs), model, threshold=0.3)
    return _restore_columns(scored.where(col("predicted") == 0), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (5-word shingles, similarity >= 0.8).

    Duplicate rows are reduced to one, and null ids sort last. Texts without words are all kept, and texts are
    never truncated. All columns pass through unchanged regardless of name. Empty input produces empty output.
    """
    return drop_near_duplicates(
        spread(docs), SimilarityConfig(shingle_words=5, min_percent=80)
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate substrings of 100 bytes or more, and drop documents emptied as a result.

    Texts with nothing to remove, including null and empty ones, are unchanged. Texts are searched in full.
    Rows with the same id and text are treated as one document and get the same result. Different texts with the
    same id are ordered by hash, and null ids sort last. ``n_chars``, if present, is updated to match the new text.
    Other columns pass through unchanged regardless of name. Empty input produces empty output.
    """
    annotated = find_repeats(
        _pack_passthrough_columns(spread(docs)), min_bytes=100, whole_characters=True
    )
    is_unchanged = col("n_removed") == 0
    deduped_text = col("kept").cast("string")
    remaining = annotated.where(is_unchanged | (col("n_removed") < col("n_bytes")))
    deduped = remaining.withColumn(
        "text", when(is_unchanged, col("text")).otherwise(deduped_text)
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("other.n_chars")).otherwise(
            length(deduped_text)
        )
        deduped = deduped.withColumn(
            "other", col("other").withField("n_chars", n_chars)
        )
    return _restore_columns(deduped, docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark.

    Null and empty texts are kept, texts are never truncated, and duplicate rows are kept or dropped together. All
    columns pass through unchanged regardless of name. Empty input produces empty output.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    annotated = find_contamination(
        _pack_passthrough_columns(spread(docs)),
        benchmark,
        phrase_words=13,
        min_percent=5,
    )
    return _restore_columns(annotated.where(~col("contaminated")), docs.columns)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Replace each text with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to it).

    Null and empty texts produce no token ids, and texts are never truncated. Each input row, including duplicates,
    produces exactly one output row. Other columns are preserved unless their names collide with the new columns.
    """
    ranks_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE
    )
    return bpe.encode(
        spread(docs), bpe.ByteVocabulary.load(ranks_path), round_trip=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subdirectory of ``output``, which defaults to a new path under ``spark.checkpoint.dir``.
    Rerunning with the same ``output`` reuses completed stages, or raises ``ValueError`` if an input file has
    changed. An empty documents table produces an empty table at every stage.
    """
    if output:
        _require_same_inputs(spark, sf_dir, output)
    output = output or make_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output}/{stage_number}_{name}"
        is_finished = bool(Store(spark, path, schema="").parts())
        docs = (
            Store.open(spark, path).read()
            if is_finished
            else publish(stage(spark, docs, sf_dir), path)
        )
    return docs


def _require_same_inputs(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Save a checksum of each input's file paths, sizes and modification times, or verify it against the saved one."""
    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    ).alias("file")
    hash_dfs = (
        spark.read.parquet(f"{sf_dir}/{name}.parquet").select(file_hash).distinct()
        for name in INPUTS
    )
    checksums = {
        name: hash_df.agg(bit_xor("file")).first()[0]
        for name, hash_df in zip(INPUTS, hash_dfs)
    }
    checksum_store = Store(spark, f"{output}/inputs", "name STRING, checksum BIGINT")
    if not checksum_store.parts():
        checksum_store.replace(
            spark.createDataFrame(list(checksums.items()), checksum_store.schema)
        )
    elif dict(checksum_store.read().collect()) != checksums:
        raise ValueError(
            f"{output} holds the stages of other input files. Give this run a new folder."
        )


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into the ``other`` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("other"))


def _restore_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Unpack the original ``columns`` from the ``other`` struct, keeping the current ``text``."""
    return docs.select(
        *(
            col("text") if name == "text" else col("other")[name].alias(name)
            for name in columns
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and tokenise a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="a folder for each stage's table: a new one, or that of a run to resume",
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.tables, arguments.output)

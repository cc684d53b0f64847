"""Token counts of documents, kept in a digest cache.

Counts are stored under the digest of the text and the digest of the tokenizer file. A run
joins the digests of its documents to the stored counts, encodes each distinct missing text
once, and appends the new counts to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.tables import prepare, read_documents
from adoptlens.session import shared_dir

CACHE = "text_digest binary, tokenizer_digest string, n_tokens long"

#: How byte-level BPE splits text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters on whose class every Unicode version agrees: Latin text and common punctuation.
PLAIN = regex.compile(r"[\t\n\r\x20-\x7e\xa1-\xac\xae-ɏ–—‘-„…€]*")


def token_counter(definition: str):
    """A function from texts to token counts, equal to what the ``tokenizers`` library gives.

    A plain byte-level BPE definition is also loaded into ``tiktoken``, which encodes about
    five times as fast and gives the same tokens for Latin text. Other texts, and other kinds
    of tokenizer, are encoded by ``tokenizers``.
    """
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(definition)
    exact.no_truncation()
    exact.no_padding()
    slow = lambda texts: [len(x) for x in exact.encode_batch_fast(texts, add_special_tokens=False)]
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    if not (parts["model"].get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not parts.get("normalizer")
            and not any(parts["model"].get(k) for k in ("dropout", "ignore_merges", "end_of_word_suffix",
                                                        "continuing_subword_prefix"))
            and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in parts["added_tokens"])):
        return slow

    import tiktoken

    # A byte without a printable form is written as a character from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): n for token, n in parts["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def count(texts: list[str]) -> list[int]:
        out = [len(fast.encode(t, allowed_special="all")) if PLAIN.fullmatch(t) else -1 for t in texts]
        rest = [i for i, n in enumerate(out) if n < 0]
        for i, n in zip(rest, slow([texts[i] for i in rest])):
            out[i] = n
        return out

    return count


def _encode(texts: DataFrame, definition: str) -> DataFrame:
    """Token counts of ``texts(text_digest, text)``."""
    sent = texts.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = token_counter(sent.value)
        for batch in arrays.chunks(batches, limit=1 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), pa.array(count(batch.column("text").to_pylist()), pa.int64())],
                ["text_digest", "n_tokens"])

    return texts.select("text_digest", "text").mapInArrow(run, "text_digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, context: int = 1024) -> DataFrame:
    """Count the tokens of every whole text, using and extending the cache in ``cache_dir``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the calling process can read; its
    content is sent to the tasks. Returns one row per document: doc_id, n_bytes (UTF-8),
    n_tokens (no special tokens added, none cut or padded) and over_limit (more than
    ``context`` tokens). A null text counts as empty, with 0 tokens. Repeated rows and null ids
    give a row each. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_dir)
    stored = lambda: (spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer_digest") == version)
                      .groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens")))
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_digest"))

    # One row per missing digest. Its text moves once, so that copies are encoded once.
    missing = docs.select("text_digest", "text").join(stored(), "text_digest", "left_anti").dropDuplicates(["text_digest"])
    _encode(missing, definition).select("text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode(
        "append").parquet(cache_dir)

    return docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_digest").join(
        stored(), "text_digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents for the 50k byte-level BPE vocabulary.

    Each tables folder has a cache of its own under the shared folder, used again by the next
    run over the same tables.
    """
    prepare(spark)
    corpus = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return count_tokens(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                        f"{shared_dir(spark)}/adoptlens/token_counts/{corpus}")

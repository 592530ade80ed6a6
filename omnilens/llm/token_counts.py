"""Count the tokens of whole texts, encoding every distinct content once.

Counts are kept in a table that grows from run to run, under the digest of the
normalised content and that of the tokenizer's file.  A run joins its digests to
the stored counts, encodes one text of each that is missing, and appends those
counts.  A new tokenizer version has another digest and so never meets old counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.llm.stored import stored
from omnilens.session import run_folder

CACHE = "digest binary, version string, n_tokens long"
WHITE = "\t\n\x0b\x0c\r "
# Word counts that a task keeps, and texts whose words it looks up together.
KEPT_WORDS = 800_000
TEXTS_AT_ONCE = 200
# Rows of one content are dealt to this many groups, so that many copies never meet in one task.
SALTS = 4096


def drops_space(tokenizer: bytes) -> bool:
    """Whether a tokenizer splits at ASCII white space and gives it no tokens.

    True for a .json tokenizer that cuts out the matches of a pattern which
    white space cannot match; its count is then the sum over the words.
    """
    try:
        spec = json.loads(tokenizer)
    except ValueError:
        return False
    steps = spec.get("pre_tokenizer") or {}
    step = (steps.get("pretokenizers") or [steps])[0]
    pattern = (step.get("pattern") or {}).get("Regex", " ")
    added = "".join(t["content"] for t in spec.get("added_tokens", []))
    shapes = re.sub(r"\\p\{\w+\}|\\s", "", pattern)
    only_words = not re.search(r"\\S|\\W|\\D|\.|\[\^(?!\\s)| ", pattern) and not any(c in shapes + added for c in WHITE)
    return step.get("type") == "Split" and step.get("behavior") == "Removed" and bool(step.get("invert")) and only_words


@lru_cache(maxsize=2)
def counter(tokenizer: bytes) -> Callable[[list[str]], list[int]]:
    """Function that counts the tokens of texts with the content of a tokenizer file."""
    if tokenizer[:1] != b"{":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(tokenizer)
    library.no_truncation()
    library.no_padding()

    def whole(texts: list[str]) -> list[int]:
        return [len(x) for x in library.encode_batch_fast(texts, add_special_tokens=False)]

    if not drops_space(tokenizer):
        return whole
    known: dict[bytes, int] = {}

    def by_word(texts: list[str]) -> list[int]:
        counts = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            # bytes.split() cuts at ASCII white space only.
            words = [t.encode("utf-8", "replace").split() for t in texts[start : start + TEXTS_AT_ONCE]]
            new = list(set().union(*words) - known.keys())
            if len(known) + len(new) > KEPT_WORDS:
                known.clear()
                new = list(set().union(*words))
            known.update(zip(new, whole([w.decode() for w in new]), strict=True))
            counts += [sum(map(known.__getitem__, w)) for w in words]
        return counts

    return by_word


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, limit: int = 2048) -> DataFrame:
    """Token counts of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece; no begin or end tokens are added, and
    nothing is truncated.  ``cache`` is the folder of the count table, created
    when missing; only one run at a time may append to it.  Returns ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).
    Null counts as empty; repeated rows keep their rows; other columns are
    ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer = file.read()
    version = hashlib.sha256(tokenizer).hexdigest()
    text = F.coalesce("text", F.lit(""))
    normal = F.trim(F.regexp_replace(text, r"[\t\n\x0B\f\r ]+", " ")) if drops_space(tokenizer) else text
    keyed = docs.select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(normal.cast("binary"), 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    )
    rows = stored(keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest", "salt"), "digests")

    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version).select("digest", "n_tokens")
    missing = rows.groupBy("digest").agg(F.min("salt").alias("salt")).join(counts, "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer)
        for batch in batches:
            found = count(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["digest", "n_tokens"])

    # A digest has one salt here, so grouping by both gives each digest once and needs no further shuffle.
    texts = keyed.select("digest", "salt", "text").join(missing, ["digest", "salt"], "left_semi")
    texts = texts.groupBy("digest", "salt").agg(F.min("text").alias("text")).select("digest", "text")
    new = texts.mapInArrow(encode, "digest binary, n_tokens long")
    stored(new, "new-counts").select("digest", F.lit(version).alias("version"), "n_tokens").write.mode("append").parquet(cache)
    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
    # A run that was cut off and repeated may have stored a count twice.
    counts = counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of all ``documents`` by the word tokenizer in ``$TOKENIZER_DIR``, with a fresh count table."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, run_folder(spark, "token-counts"))

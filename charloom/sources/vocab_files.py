"""Vocabulary files: each character followed by one LF, in code-point order.

The file is UTF-8 with no escaping, so the LF entry appears as two LFs. A file
is read without newline translation; it is valid when it is a sequence of
(character, LF) pairs in strictly increasing code-point order. An empty file
is a valid, empty vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.functions.text import code_points
from charloom.operators.vocab import Vocabulary, vocabulary_from_table
from charloom.sources.tables import read_table


def _entries(chars: Column, m: Column) -> Column:
    return F.when(m > 0, F.transform(F.sequence(F.lit(0), m - 1), lambda i: F.get(chars, i * 2))).otherwise(
        F.array().cast("array<string>"))


def parse_vocab_files(files: DataFrame) -> DataFrame:
    """(path, content) -> (path, valid, reason, entries array<string>).

    Checks, in order: UTF-8, every entry followed by LF, no repeated
    character, strictly increasing order. Runs as JVM array expressions."""
    text = F.when(F.is_valid_utf8("content"), F.decode("content", "UTF-8"))
    chars = code_points(text)
    staged = files.select("path", text.alias("text"), chars.alias("chars"))
    n = F.size("chars")
    m = F.floor(n / 2).cast("int")
    staged = staged.withColumn("m", m).withColumn("entries", _entries(F.col("chars"), F.col("m")))
    seps_ok = (n % 2 == 0) & F.forall(
        F.when(F.col("m") > 0, F.sequence(F.lit(0), F.col("m") - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.get(F.col("chars"), i * 2 + 1) == F.lit("\n"))
    ordered = F.forall(
        F.when(F.col("m") > 1, F.sequence(F.lit(1), F.col("m") - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.get(F.col("entries"), i - 1) < F.get(F.col("entries"), i))
    repeated = F.size(F.array_distinct("entries")) < F.col("m")
    reason = (F.when(F.col("text").isNull(), F.lit("not valid UTF-8"))
              .when(~seps_ok, F.lit("entry not followed by LF"))
              .when(repeated, F.lit("repeated character"))
              .when(~ordered, F.lit("entries out of code-point order")))
    return staged.select("path", reason.isNull().alias("valid"), reason.alias("reason"), "entries")


def vocab_entries(parsed: DataFrame) -> DataFrame:
    """Valid files only: one row per entry (path, ch, token_id)."""
    return parsed.where("valid").select("path", F.posexplode("entries").alias("token_id", "ch")).select(
        "path", "ch", F.col("token_id").cast("int").alias("token_id"))


def invalid_vocab_files(parsed: DataFrame) -> DataFrame:
    """The report of invalid files: path, reason."""
    return parsed.where(~F.col("valid")).select("path", "reason")


def read_vocab(vocab_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read every stored vocabulary: (entries of valid files, invalid report)."""
    parsed = parse_vocab_files(vocab_files.select("path", "content"))
    return vocab_entries(parsed), invalid_vocab_files(parsed)


def load_vocabulary(spark: SparkSession, folder: str, path: str) -> Vocabulary:
    """The vocabulary stored at `path` in the vocab_files table of `folder`;
    fails when the file is missing or invalid."""
    files = read_table(spark, folder, "vocab_files").where(F.col("path") == path).select("path", "content")
    parsed = parse_vocab_files(files).collect()
    if not parsed:
        raise ValueError(f"no vocabulary file {path}")
    row = parsed[0]
    if not row["valid"]:
        raise ValueError(f"vocabulary file {path} is invalid: {row['reason']}")
    return Vocabulary.from_chars(row["entries"])


def vocab_file_lines(vocab: DataFrame, ch: str = "ch") -> DataFrame:
    """One partition of characters in code-point order, ready for the text
    writer, which ends each one with LF. The vocabulary is bounded by
    Unicode, so one partition is safe."""
    return vocab.select(F.col(ch).alias("value")).repartition(1).sortWithinPartitions("value")


def write_vocab_file(vocab: DataFrame, path: str, ch: str = "ch") -> None:
    """Write the vocabulary file (a folder with one part file) at `path`."""
    vocab_file_lines(vocab, ch).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_vocab_file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """The written vocabulary file's bytes: (path, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("path", "content"))


def vocabulary_from_entries(entries: DataFrame) -> Vocabulary:
    """Collect (ch, token_id) entries of one file into a Vocabulary."""
    return vocabulary_from_table(entries)

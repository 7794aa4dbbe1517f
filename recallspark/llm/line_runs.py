"""Delete runs of lines that already stand earlier in the corpus.

The smallest line hash of every window of ``run`` neighbouring lines is its
fingerprint, as in winnowing, so two equal windows always share one.  Only windows
whose fingerprint occurs again are compared, by a hash of all their lines, and every
line in a window that stands earlier is deleted.  Overlapping windows make up longer
runs.

One or two lines are a run of their own if they have many words or are a whole
document; these are compared by a hash of all their lines.

All steps are column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest lines that are deleted together, whatever their length.
RUN_LINES = 3
#: Fewest words of a shorter run, unless it is a whole document.
RUN_WORDS = 50


def _fingerprints(lines: DataFrame, run: int, words: int) -> DataFrame:
    """Every run that can be deleted, with its fingerprint: key, fingerprint, [first line, number of lines, hash]."""

    def windows(size: int) -> str:
        own = f"slice(hashes, s + 1, {size})"
        together = " + ".join(f"words[s + {i}]" for i in range(size))
        starts = f"if(size(hashes) >= {size}, sequence(0, size(hashes) - {size}), array())"
        if size < run:
            starts = f"filter({starts}, s -> size(hashes) = {size} or {together} >= {words})"
        # With few lines to choose from, a run is its own fingerprint.
        fingerprint = f"array_min({own})" if size == run else f"xxhash64({own})"
        return f"""transform({starts}, s -> struct(
            {fingerprint} as fingerprint, struct(s as first, {size} as size, xxhash64({own}) as window) as at))"""

    return lines.select("key", F.inline(F.expr(f"concat({', '.join(windows(size) for size in range(1, run + 1))})")))


def later_lines(
    df: DataFrame, key: str = "doc_id", text: str = "text", run: int = RUN_LINES, words: int = RUN_WORDS
) -> DataFrame:
    """``key`` and ``lines``, the numbers (from 0) of the lines to delete, for each document that has any.

    A run has at least ``run`` lines, or at least ``words`` words in fewer lines.  A
    document with fewer lines and words is only compared as a whole, with other such
    documents.  Lines are compared as they are.  Lines of white space only are passed
    over and are deleted with the run that they stand in.  A run is earlier if its
    document has a smaller key or, in the same document, if it starts earlier.
    """
    filled = F.expr(
        """filter(transform(split(text, '\\n'), (x, i) -> struct(
                      i, xxhash64(x) as h, regexp_count(x, '[^\\\\x20\\\\x09-\\\\x0D]+') as words)),
                  x -> x.words > 0)"""
    )
    lines = (
        df.select(df[key].alias("key"), df[text].cast("string").alias("text"))
        .where("key is not null and text is not null")
        .select("key", filled.alias("lines"))
        .select("key", F.col("lines.i").alias("numbers"), F.col("lines.h").alias("hashes"), "lines.words")
    )
    picked = _fingerprints(lines, run, words)
    often = picked.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    near = picked.join(often, "fingerprint").select("key", "at.*")
    source = near.groupBy("window").agg(F.min(F.struct("key", "first")).alias("source"))
    later = near.join(source, "window").where(F.struct("key", "first") > F.col("source"))
    runs = later.groupBy("key").agg(F.collect_set(F.struct("first", "size")).alias("runs"))
    # From the first to the last line of each run, in the document's own numbering.
    covered = F.expr(
        "array_distinct(flatten(transform(runs, r -> sequence(numbers[r.first], numbers[r.first + r.size - 1]))))"
    )
    return runs.join(lines.select("key", "numbers"), "key").select(F.col("key").alias(key), covered.alias("lines"))


def drop_later_lines(
    df: DataFrame, key: str = "doc_id", text: str = "text", run: int = RUN_LINES, words: int = RUN_WORDS
) -> DataFrame:
    """``df`` without the lines of runs that stand earlier in it; the first copy of each run stays.

    All columns are kept.  A document of which no word is left is left out.
    Documents without repeated runs, null and empty texts, and rows without a key
    stay as they are.  Keys must be unique: the rows of a repeated key are taken for
    one document each and lose the same lines.
    """
    found = later_lines(df, key, text, run, words).select(F.col(key).alias("_key"), F.col("lines").alias("_lines"))
    names, df = df.columns, df.select(F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("_row"))
    # The outer transform gives the split text a name, so that it is split once and not for every line.
    left = F.expr(
        f"""array_join(transform(array(split(_row.`{text}`, '\\n')), every ->
                transform(array_except(sequence(0, size(every) - 1), _lines), i -> every[i]))[0], '\\n')"""
    )
    joined = df.join(found, F.col("_row")[key] == F.col("_key"), "left")
    old = F.col("_row")[text]
    joined = joined.withColumn("_text", F.when(F.col("_lines").isNull(), old).otherwise(left))
    kept = joined.where(F.col("_lines").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[F.col("_text" if name == text else f"_row.`{name}`").alias(name) for name in names])


def documents_without_repeated_runs(documents: DataFrame) -> DataFrame:
    """Every document that has words left, with its text after the deletion and the number of lines deleted."""
    before = F.size(F.split("text", "\n"))
    cut = drop_later_lines(documents.select("doc_id", "text", before.alias("n_lines")))
    removed = F.coalesce(F.col("n_lines") - F.size(F.split("text", "\n")), F.lit(0))
    return cut.select("doc_id", "text", removed.alias("n_removed"))

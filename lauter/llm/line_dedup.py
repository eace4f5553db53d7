"""Remove boilerplate: long lines that many documents share."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from lauter.llm.corpus import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    read_corpus_table,
    store,
    temp_column_name,
    text_or_empty,
)

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# DuckDB query equivalent to `line_dedup`.
LINE_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \\t-\\r]+|[ \\t-\\r]+$', '', 'g'),
        '{ascii_uppercase}', '{ascii_lowercase}') AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (keeper IS NULL OR keeper = doc_id), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""


def _lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each line with a normalized length of at least `min_length`."""
    return (
        select_keyed_texts(docs)
        .select(*DOC_KEY, posexplode(split("text", "\n")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(_WHITE_SPACE)))
        .where(length("line") >= min_length)
        .select(
            *DOC_KEY,
            "position",
            unhex(md5(_lower_ascii(col("line")))).alias("line_hash"),
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines in a lambda. A column could be inlined into a caller's filter, re-splitting the text per line.
    return transform(array(split(text, "\n")), rebuild_text)[0]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove lines shared by at least `min_documents` documents, adding `n_lines` (before removal) and `n_dropped`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z, and only if at least
    `min_length` code points remain. The document with the largest `doc_id` keeps a shared line. Lines
    are counted by hash, so the texts are shuffled only once, to join with the positions to drop.

    An empty or null text counts as one empty line and is left unchanged. Rows with the same id count as
    one document, as do all rows with a null id, which ranks lowest. Input columns with the same names
    as the two counts are replaced.
    """
    lines = store(_hashed_lines(docs, min_length))
    docs_by_line = lines.select("line_hash", "doc_id").distinct().groupBy("line_hash")
    counts = docs_by_line.agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    common_lines = store(counts.where(col("n_documents") >= min_documents))

    positions_col = temp_column_name()
    lines_to_drop = lines.join(common_lines, "line_hash").where("NOT doc_id <=> keeper")
    joined = join_results(
        docs,
        lines_to_drop.groupBy(*DOC_KEY).agg(
            collect_set("position").alias(positions_col)
        ),
    )
    cleaned_text = _remove_lines(col("text"), col(positions_col))
    output_cols = {
        "text": when(col(positions_col).isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": size(split(text_or_empty(), "\n")).cast("long"),
        "n_dropped": coalesce(array_size(positions_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_cols).drop(positions_col)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip menus, footers and license lines that five or more documents share.

    Return one row per document with its line count, the number of lines dropped, and a digest of the remaining text.
    """
    cleaned = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )

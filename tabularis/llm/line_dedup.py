"""Removal of boilerplate lines by their frequency within a site.

A line that stands on a large share of a site's pages is a menu, a notice or
a signature, not content.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.persist import written
from tabularis.sources import read_table

#: A line on more than this share of a site's distinct pages is boilerplate.
BOILERPLATE_RATIO = 0.08
#: ... if it stands on this many distinct pages at least.
LEAST_PAGES = 3

#: The same result in SQL, for a table ``documents``.
SITE_LINE_DEDUP_SQL = f"""
WITH pages AS (
  SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL
), totals AS (
  SELECT source, count(*) AS pages FROM pages GROUP BY source
), counts AS (
  SELECT source, line, count(*) AS n
  FROM (SELECT DISTINCT source, text, trim(unnest(string_split(text, chr(10)))) AS line FROM pages)
  WHERE line <> '' GROUP BY source, line
), bad AS (
  SELECT c.source, line FROM counts c JOIN totals t ON c.source IS NOT DISTINCT FROM t.source
  WHERE n >= {LEAST_PAGES} AND n > {BOILERPLATE_RATIO} * pages
), lines AS (
  SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS k
  FROM documents
), kept AS (
  SELECT doc_id, string_agg(line, chr(10) ORDER BY k) AS text, count(*) AS n FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.source IS NOT DISTINCT FROM l.source AND b.line = trim(l.line))
  GROUP BY doc_id
)
SELECT d.doc_id, CASE WHEN d.text IS NULL THEN NULL ELSE coalesce(k.text, '') END AS text,
       CAST(coalesce(len(string_split(d.text, chr(10))), 0) - coalesce(k.n, 0) AS BIGINT) AS n_removed
FROM documents d LEFT JOIN kept k ON k.doc_id = d.doc_id
"""


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def site_boilerplate(docs: DataFrame, site_col: str, text_col: str, ratio: float, least_pages: int) -> DataFrame:
    """``site`` and ``boilerplate``, the hashes of its boilerplate lines.

    Copies of a whole page count as one page.  A site's lines above the ratio
    number at most (mean lines a page) / ``ratio``, so the array stays short
    however large the site is.  Counts are summed before the shuffle.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(site_col).alias("site"),
        F.xxhash64(text_col).alias("page"),
        F.array_distinct(F.transform(
            F.filter(F.split(text_col, "\n"), lambda x: F.trim(x) != ""), _line_key)).alias("lines"),
    )
    # One row for each page and line; a null line stands for the page itself.
    each = lines.select("site", "page", F.explode(F.concat("lines", F.array(F.lit(None).cast("bigint")))).alias("line"))
    counts = each.distinct().groupBy("site", "line").agg(F.count("*").alias("pages"))
    totals = counts.where("line IS NULL").select(F.col("site").alias("total_site"), F.col("pages").alias("total"))
    often = counts.where(F.col("line").isNotNull() & (F.col("pages") >= least_pages))
    return (
        often.join(totals, F.col("site").eqNullSafe(F.col("total_site")))
        .where(F.col("pages") > ratio * F.col("total"))
        .groupBy("site").agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                           ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES,
                           removed_col: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of the text.

    All rows and columns stay, in their order; ``removed_col`` adds the number
    of lines taken out.  A text of nothing but boilerplate becomes empty, a null
    text stays null, blank lines stay, and rows without a site form a site of
    their own.  Lines are compared without leading and trailing spaces, by a
    64-bit hash.  A column that is already named ``removed_col`` is replaced.
    """
    if removed_col:
        docs = docs.drop(removed_col)
    # As a table of known size, so that Spark need not move the texts when it is small.
    bad = written(site_boilerplate(docs, site_col, text_col, ratio, least_pages), "boilerplate")
    site, marks = "__site_of_lines", "__boilerplate_lines"
    joined = docs.join(bad.select(F.col("site").alias(site), F.col("boilerplate").alias(marks)),
                       docs[site_col].eqNullSafe(F.col(site)), "left")
    text, lines = docs[text_col], F.split(docs[text_col], "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col(marks), _line_key(x)))
    clean = F.when(F.col(marks).isNull(), text).otherwise(F.array_join(kept, "\n"))
    columns = [clean.alias(c) if c == text_col else docs[c] for c in docs.columns]
    if removed_col:
        gone = F.when(F.col(marks).isNull() | text.isNull(), 0).otherwise(F.size(lines) - F.size(kept))
        columns.append(gone.cast("bigint").alias(removed_col))
    return joined.select(*columns)


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source, and how many went."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    return drop_boilerplate_lines(docs, removed_col="n_removed").select("doc_id", "text", "n_removed")

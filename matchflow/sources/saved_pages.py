"""Load saved page files into the pages table.

A page is saved as one UTF-8 file with its text as received. What else is known
about it stands in a table of records: the file's name and the columns of the
pages table but ``html``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.sources import sinks
from matchflow.sources.tables import SCHEMAS

PAGE_COLUMNS = SCHEMAS["odds_pages"].fieldNames()


def read_saved_pages(spark: SparkSession, folder: str, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages, rejected files) of all files below ``folder``.

    ``records`` has ``file``, the file's path within ``folder``, and the page's other
    columns. Text is taken as it is: line breaks, white space and entities stay, and an
    empty file is a page without text. A file without a record or with bytes that aren't
    UTF-8 is rejected with its path and the reason and stops no other file. An empty file
    without a record is ignored.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    # Paths come as addresses: with a scheme, and with blanks and other signs written as %XX.
    name = F.substring_index(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), root, -1)
    known = records.select("file", *[c for c in PAGE_COLUMNS if c != "html"], F.lit(True).alias("_known")) \
        .dropDuplicates(["page_id"])
    text = F.col("content").cast("string")
    reason = F.when(F.col("_known").isNull(), F.lit("no record")).when(~F.is_valid_utf8(text), F.lit("not UTF-8"))
    rows = files.select(name.alias("file"), "path", text.alias("html"), "content").join(known, "file", "left") \
        .withColumn("reason", reason)
    # Spark's reader passes over files without content; each is looked up by its record.
    without = known.join(files.select(name.alias("file")), "file", "left_anti").select("file").distinct()
    empty = [(r["file"],) for r in without.toLocalIterator() if sinks.is_empty_file(spark, f"{folder}/{r['file']}")]
    blank = known.join(spark.createDataFrame(empty, "file string"), "file").withColumn("html", F.lit(""))
    return (rows.where("reason is null").select(*PAGE_COLUMNS).unionByName(blank.select(*PAGE_COLUMNS)),
            rows.where("reason is not null").select("path", "reason"))


def load_saved_pages(spark: SparkSession, folder: str, records: DataFrame, pages_path: str,
                     quarantine_path: str) -> DataFrame:
    """Add the pages saved below ``folder`` to the table at ``pages_path`` and return the table.

    Pages that the table has already are not added again. The table at ``quarantine_path``
    lists the files that could not be loaded this time; once mended they are loaded like new ones.
    """
    pages, rejected = read_saved_pages(spark, folder, records)
    stored = sinks.read_if_exists(spark, pages_path)
    if stored is not None:
        pages = pages.join(stored.select("page_id"), "page_id", "left_anti").select(*PAGE_COLUMNS)
    sinks.append_table(pages, pages_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(pages_path)

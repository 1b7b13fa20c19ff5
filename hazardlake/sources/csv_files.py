"""CSV sources with a declared schema: headed CSV files under a prefix and
CSV files in a legacy Korean encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_csv(spark: SparkSession, paths, schema: str, sep: str = ",", null_value: str = "",
             multi_line: bool = False, glob: str | None = None) -> DataFrame:
    """Headed CSV: comma or other separator, doubled quotes inside quoted
    fields, empty text as NULL, every matching file under the paths."""
    r = (spark.read.schema(schema).option("header", True).option("sep", sep)
         .option("quote", '"').option("escape", '"').option("nullValue", null_value)
         .option("multiLine", multi_line).option("mode", "PERMISSIVE"))
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.csv(paths)


def scan_encoded_csv(files: DataFrame, columns: dict[str, str], encoding: str = "EUC-KR") -> DataFrame:
    """Rows of small headed CSV files in a legacy character set.

    ``files`` holds one whole file per row as ``content``, as the table of
    shipped files or Spark's ``binaryFile`` source give them. ``columns`` maps
    header names to output names. Each file may have them in its own order; a
    column it lacks is NULL. The other columns of ``files`` stay, and
    ``line_no`` counts a file's lines from 1, the header not included. The
    encoding is given, not guessed.
    """
    # Character sets other than UTF-8/16/32 need this switch.
    files.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    kept = [c for c in files.columns if c != "content"]
    lines = files.select(*kept, F.split(F.decode("content", encoding), "\r?\n").alias("lines"))
    rows = lines.select(*kept, _fields(F.get("lines", F.lit(0))).alias("header"),
                        F.posexplode_outer("lines").alias("line_no", "line"))
    rows = rows.where((F.col("line_no") > 0) & (F.trim("line") != "")).withColumn("fields", _fields(F.col("line")))
    return rows.select(*kept, "line_no", *[
        F.get("fields", F.nullif(F.array_position("header", F.lit(name)), F.lit(0)).cast("int") - 1).alias(out)
        for name, out in columns.items()])


def _fields(line: Column) -> Column:
    """Trimmed fields of a comma-separated line; quoted ones may hold commas and doubled quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',(\s*"(?:[^"]++|"")*+"\s*|[^,]*)'), F.lit(1))
    return F.transform(found, lambda f: F.when(
        F.trim(f).startswith('"'), F.replace(F.regexp_replace(F.trim(f), '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(F.trim(f)))

"""Chart-ready JSON documents: build, publish and read back.

A report is published as one JSON array, one element per point, in position
order. Scatter points are ``{"data": {"x", "y"}, "name", "logo", "color"}``;
bubble points are ``{"data": {"x", "y", "r", "name"}, "primary color",
"secondary color"}``. Missing numbers are written as JSON ``null``.

Documents are built by Spark: each point is turned into JSON text next to its
data, and the texts of one report are gathered into one array. A report holds
one point per team or qualifying passer, so one document per report is small.
Documents are written as text under ``<folder>/report=<name>/`` (and
``season=<s>/`` when published per season); Spark's commit protocol makes a
partition visible only once it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_OPTIONS = {"ignoreNullFields": "false"}

BUBBLE_REPORTS_SUFFIXES = ("screen", "trick", "motion", "no_huddle", "rpo")


def is_bubble(report: Column) -> Column:
    """True for reports drawn as bubbles: charted conditions and qb_pa."""
    cond = report == "qb_pa"
    for s in BUBBLE_REPORTS_SUFFIXES:
        cond = cond | report.isin(f"off_{s}", f"def_{s}")
    return cond


def point_json() -> Column:
    """JSON text of one point from the flat point columns."""
    scatter = F.struct(
        F.struct(F.col("x").alias("x"), F.col("y").alias("y")).alias("data"),
        F.col("name").alias("name"),
        F.col("logo").alias("logo"),
        F.col("color").alias("color"),
    )
    bubble = F.struct(
        F.struct(F.col("x").alias("x"), F.col("y").alias("y"), F.col("r").alias("r"), F.col("name").alias("name")).alias("data"),
        F.col("primary_color").alias("primary color"),
        F.col("secondary_color").alias("secondary color"),
    )
    return F.when(is_bubble(F.col("report")), F.to_json(bubble, _JSON_OPTIONS)).otherwise(F.to_json(scatter, _JSON_OPTIONS))


def report_documents(points: DataFrame, names: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One document per row of ``names`` (columns ``*keys, report``).

    A name with no points gets ``[]``.
    """
    keys = list(keys)
    docs = (
        points.select(*keys, "report", F.struct("position", point_json().alias("json")).alias("p"))
        .groupBy(*keys, "report")
        .agg(F.array_sort(F.collect_list("p")).alias("ps"))
        .select(*keys, "report", F.concat(F.lit("["), F.array_join(F.transform("ps", lambda p: p["json"]), ","), F.lit("]")).alias("document"))
    )
    return names.join(docs, [*keys, "report"], "left").select(
        *keys, "report", F.coalesce(F.col("document"), F.lit("[]")).alias("document")
    )


def single_document(rows: DataFrame, report: str, order: Sequence[Column]) -> DataFrame:
    """The document of one report's flat rows, points in ``order``.

    Scatter rows carry team, x, y, logo, color; bubble rows team (or a passer
    ``name``), x, y, r, primary_color, secondary_color. A report holds one row
    per team or qualifying passer, so numbering them in one window is small.
    """
    cols = {
        "report": F.lit(report),
        "name": F.col("name") if "name" in rows.columns else F.col("team"),
        "r": F.col("r").cast("double") if "r" in rows.columns else F.lit(None).cast("double"),
    }
    for c in ("logo", "color", "primary_color", "secondary_color"):
        cols[c] = F.col(c) if c in rows.columns else F.lit(None).cast("string")
    pts = rows.withColumns(cols).withColumn("position", F.row_number().over(Window.orderBy(*order)))
    names = rows.sparkSession.createDataFrame([(report,)], "report string")
    return report_documents(pts, names)


def write_documents(docs: DataFrame, folder: str, keys: Sequence[str] = (), replace_all: bool = True) -> None:
    """Write each document as ``<folder>/[<key>=<v>/...]report=<name>/part-*.txt``.

    ``replace_all`` overwrites the whole folder; otherwise only the partitions
    of the given documents are replaced and other reports stay as they are.
    """
    keys = list(keys)
    writer = docs.select(*keys, "report", "document").repartition(*keys, "report").write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic")
    writer.partitionBy(*keys, "report").text(folder)


_POINT = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
        T.StructField("r", T.DoubleType()), T.StructField("name", T.StringType()),
    ])),
    T.StructField("name", T.StringType()), T.StructField("logo", T.StringType()),
    T.StructField("color", T.StringType()), T.StructField("primary color", T.StringType()),
    T.StructField("secondary color", T.StringType()),
])


def read_documents(spark: SparkSession, folder: str, keys: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Published documents as rows, one per array element.

    Columns: ``*keys``, report, position (1-based), name, x, y, r, logo,
    color, primary_color, secondary_color. ``keys`` are extra partition
    columns as ``(name, type)``, e.g. ``[("season", "int")]``.
    """
    schema = ", ".join(["value string", *[f"{k} {t}" for k, t in keys], "report string"])
    raw = spark.read.schema(schema).option("basePath", folder).text(folder)
    names = [k for k, _t in keys]
    parsed = raw.select(*names, "report", F.posexplode(F.from_json("value", T.ArrayType(_POINT))).alias("pos", "p"))
    return parsed.select(
        *names,
        "report",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("p.name"), F.col("p.data.name")).alias("name"),
        F.col("p.data.x").alias("x"),
        F.col("p.data.y").alias("y"),
        F.col("p.data.r").alias("r"),
        F.col("p.logo").alias("logo"),
        F.col("p.color").alias("color"),
        F.col("p.`primary color`").alias("primary_color"),
        F.col("p.`secondary color`").alias("secondary_color"),
    )

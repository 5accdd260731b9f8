"""Dashboard rows: displayable top terms, chart metrics and their JSON chart documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import text as tx

TRENDING_TITLE = "Trending Topics in "
BUBBLE_TITLE = "Bubble Trending Topics in "
HOT_WORDS_TITLE = "HotWords in "
TOP_CONTENT_TITLE = "Tophashtag's top content in "
SENTIMENT_TITLE = "Sentiment "
CATEGORY_TITLE = "Category "

# Values above this get a label in the bubble chart.
LABEL_THRESHOLD = 10.0


def displayable(top: DataFrame, term_col: str, count_col: str, serving_stop: list[str],
                pattern: str) -> DataFrame:
    """Rows that may be shown: non-null count, not a serving stop word, matching ``pattern``.

    The filter runs after the top-k, so removed rows are not refilled and ranks
    keep their gaps.
    """
    keep = (F.col(count_col).isNotNull()
            & ~F.col(term_col).isin(sorted(set(serving_stop)))
            & F.col(term_col).rlike(pattern))
    return top.filter(keep).withColumn("value", F.col(count_col).cast("double")).drop(count_col)


def displayable_words(top_words: DataFrame, serving_stop: list[str], term_col: str = "word",
                      count_col: str = "word_count") -> DataFrame:
    return displayable(top_words, term_col, count_col, serving_stop, tx.DISPLAYABLE_WORD)


def displayable_tags(top_tags: DataFrame, serving_stop: list[str]) -> DataFrame:
    return displayable(top_tags, "tag", "tag_count", serving_stop, tx.DISPLAYABLE_TAG)


def chart_rows(shown: DataFrame, term_col: str, title: str, location_col: Column | None = None) -> DataFrame:
    """location, graph_title, rank, name, value from displayable rows."""
    loc = F.col("location") if location_col is None else location_col
    return shown.select(loc.alias("location"),
                        F.concat(F.lit(title), loc).alias("graph_title"),
                        F.col("rank").cast("int").alias("rank"),
                        F.col(term_col).alias("name"),
                        F.col("value").cast("double").alias("value"))


def flag_labelled(rows: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    return rows.select("location", "rank", "name", "value",
                       (F.col("value") > F.lit(threshold)).alias("labelled"))


def to_series(rows: DataFrame, locations: DataFrame, title: str) -> DataFrame:
    """One row per location: parallel name and value arrays in rank order (empty when no rows).

    ``rows`` holds at most k rows per location, so collecting one location's
    points into arrays is bounded by k.
    """
    packed = (rows.groupBy("location")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "name", "value"))).alias("pts")))
    out = locations.select("location").distinct().join(packed, "location", "left")
    pts = F.coalesce(F.col("pts"), F.array().cast("array<struct<rank:int,name:string,value:double>>"))
    return out.select("location",
                      F.concat(F.lit(title), F.col("location")).alias("graph_title"),
                      F.transform(pts, lambda p: p["name"]).alias("x_axis_labels"),
                      F.transform(pts, lambda p: p["value"]).alias("y_axis_values"))


def from_series(series: DataFrame) -> DataFrame:
    """One (location, position, name, value) row per array position, position from 1."""
    zipped = series.select("location", F.posexplode(F.arrays_zip(
        F.col("x_axis_labels").alias("name"), F.col("y_axis_values").alias("value"))).alias("i", "p"))
    return zipped.select("location", (F.col("i") + 1).cast("int").alias("position"),
                         F.col("p.name").alias("name"), F.col("p.value").alias("value"))


def axis_document(rows: DataFrame, location: str, title: str, x_title: str) -> DataFrame:
    """The axis-form chart document: labels and float values in rank order."""
    pts = F.sort_array(F.collect_list(F.struct("rank", "name", "value")))
    agg = rows.agg(pts.alias("pts"))
    doc = F.struct(
        F.lit(location).alias("country"),
        F.lit(title + location).alias("graphTitle"),
        F.coalesce(F.transform("pts", lambda p: p["name"]), F.array().cast("array<string>")).alias("xAxisLabels"),
        F.lit(x_title).alias("xAxisTitle"),
        F.lit("Value").alias("yAxisTitle"),
        F.coalesce(F.transform("pts", lambda p: p["value"].cast("double")),
                   F.array().cast("array<double>")).alias("yAxisValues"),
    )
    return agg.select(F.to_json(doc).alias("document"))


def point_document(rows: DataFrame, location: str, title: str, order_col: str, value_type: str) -> DataFrame:
    """The point-form chart document: names and values in ``order_col`` order."""
    pts = F.sort_array(F.collect_list(F.struct(order_col, "name", "value")))
    agg = rows.agg(pts.alias("pts"))
    doc = F.struct(
        F.lit(title + location).alias("graphTitle"),
        F.lit(location).alias("location"),
        F.coalesce(F.transform("pts", lambda p: p["name"]), F.array().cast("array<string>")).alias("name"),
        F.coalesce(F.transform("pts", lambda p: p["value"].cast(value_type)),
                   F.array().cast(f"array<{value_type}>")).alias("value"),
    )
    return agg.select(F.to_json(doc).alias("document"))


def to_documents(snapshot: DataFrame) -> DataFrame:
    """location, rank, document: each snapshot row as a JSON object {tag, tag_count}."""
    return snapshot.select("location", "rank", F.to_json(F.struct("tag", "tag_count")).alias("document"))


def with_share(counts: DataFrame, by: tuple = ()) -> DataFrame:
    """share = 100 * value / total within ``by``, rounded half up to one decimal; null for total 0.

    Only used on domain-count rows (a handful per group).
    """
    total = F.sum("value").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.round(F.try_divide(F.col("value") * 100.0, total), 1))

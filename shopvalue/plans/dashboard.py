"""Dashboard jobs over the stored scored-customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvalue.operators import dashboard as dash
from shopvalue.session import published_path
from shopvalue.sources.store import publish
from shopvalue.sources.tables import Shop


def filter_segment(spark: SparkSession, base_dir: str, segment: str = dash.ALL) -> DataFrame:
    """Scored customers of one segment, or all of them."""
    return dash.filter_segment(Shop(spark, base_dir).rfm_segments, segment)


FILTER_SEGMENT_SQL = "SELECT * FROM rfm_segments"


def segment_kpis(spark: SparkSession, base_dir: str, segment: str = dash.ALL) -> DataFrame:
    """Scored customers, mean recency and mean spend of the selection."""
    return dash.segment_kpis(dash.filter_segment(Shop(spark, base_dir).rfm_segments, segment))


SEGMENT_KPIS_SQL = """
SELECT count(*) AS customers, avg(CAST(recency AS DOUBLE)) AS mean_recency,
       CAST(sum(monetary) AS DOUBLE) / count(monetary) AS mean_monetary
FROM rfm_segments
"""


def kpi_labels(spark: SparkSession, base_dir: str, segment: str = dash.ALL) -> DataFrame:
    """The headline means as shown: days with one decimal, euros as a whole number."""
    return dash.kpi_labels(segment_kpis(spark, base_dir, segment))


KPI_LABELS_SQL = f"""
WITH k AS ({SEGMENT_KPIS_SQL})
SELECT printf('%.1fd', mean_recency) AS recency_label, '€' || printf('%.0f', mean_monetary) AS monetary_label FROM k
"""


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per segment with each segment's percentage."""
    return dash.segment_distribution(Shop(spark, base_dir).rfm_segments)


SEGMENT_DISTRIBUTION_SQL = """
SELECT segment, count(*) AS customers, 100.0 * count(*) / (SELECT count(*) FROM rfm_segments) AS share
FROM rfm_segments GROUP BY segment ORDER BY customers DESC
"""


def revenue_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spend per segment, largest first, with its share of all spend."""
    return dash.revenue_by_segment(Shop(spark, base_dir).rfm_segments)


REVENUE_BY_SEGMENT_SQL = """
SELECT segment, CAST(sum(monetary) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN (SELECT sum(monetary) FROM rfm_segments) <> 0 THEN
         100.0 * CAST(sum(monetary) AS DOUBLE) / CAST((SELECT sum(monetary) FROM rfm_segments) AS DOUBLE) END AS share
FROM rfm_segments GROUP BY segment ORDER BY revenue DESC
"""


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One chart point per scored customer."""
    return dash.scatter_points(Shop(spark, base_dir).rfm_segments)


_COLOUR_CASE = """CASE segment
    WHEN 'Champions' THEN '#2E7D32' WHEN 'Loyal Customers' THEN '#558B2F'
    WHEN 'Potential Loyalists' THEN '#9CCC65' WHEN 'At Risk' THEN '#FB8C00'
    WHEN 'Cant Lose Them' THEN '#E53935' WHEN 'Hibernating' THEN '#757575'
    WHEN 'Others' THEN '#BDBDBD' ELSE '#95a5a6' END"""

SCATTER_POINTS_SQL = f"""
SELECT customer_id, recency AS x, monetary AS y, CAST(3 * frequency AS INTEGER) AS size, segment,
       {_COLOUR_CASE} AS colour
FROM rfm_segments
"""


def segment_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored customer's segment colour and marketing action."""
    return dash.segment_attributes(Shop(spark, base_dir).rfm_segments)


SEGMENT_ATTRIBUTES_SQL = f"""
SELECT customer_id, segment, {_COLOUR_CASE} AS colour,
  CASE segment WHEN 'Champions' THEN 'Récompenser' WHEN 'Loyal Customers' THEN 'Fidéliser'
    WHEN 'Potential Loyalists' THEN 'Convertir' WHEN 'At Risk' THEN 'Reconquérir'
    WHEN 'Others' THEN 'Ignorer' END AS action
FROM rfm_segments
"""


def segment_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments re-derived from the stored scores, flagging stale stored segments."""
    return dash.segment_assignment(Shop(spark, base_dir).rfm_segments)


SEGMENT_ASSIGNMENT_SQL = """
WITH d AS (
  SELECT customer_id, segment AS stored, CASE
    WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score >= 2 THEN 'Potential Loyalists'
    WHEN r_score >= 3 AND f_score >= 2 THEN 'At Risk'
    WHEN r_score < 3 AND f_score >= 4 THEN 'Cant Lose Them'
    WHEN r_score < 3 AND f_score >= 2 THEN 'Hibernating'
    ELSE 'Others' END AS segment
  FROM rfm_segments
)
SELECT customer_id, segment, stored <> segment AS stale FROM d
"""


def dashboard_refresh(spark: SparkSession, base_dir: str, publish_root: str | None = None) -> DataFrame:
    """Headline figures for every selection ('all' and each segment), plus chart data.

    Per selection it also publishes customers and revenue per segment (the share
    charts) and one scatter point per customer, all from single passes over the
    scored-customer table. Returns the eight rows of headline figures.
    """
    scored = Shop(spark, base_dir).rfm_segments
    root = publish_root or published_path(spark, "dashboard", base_dir)
    publish(dash.selection_segments(scored), f"{root}/segments")
    publish(dash.selection_points(scored), f"{root}/points")
    return dash.selection_kpis(scored)


DASHBOARD_REFRESH_SQL = """
WITH sel AS (
  SELECT * FROM (VALUES ('all'), ('Champions'), ('Loyal Customers'), ('Potential Loyalists'), ('At Risk'),
                        ('Cant Lose Them'), ('Hibernating'), ('Others')) t(selection)
),
k AS (
  SELECT sel.selection, count(s.customer_id) AS customers, avg(CAST(s.recency AS DOUBLE)) AS mean_recency,
         CAST(sum(s.monetary) AS DOUBLE) / nullif(count(s.monetary), 0) AS mean_monetary
  FROM sel LEFT JOIN rfm_segments s ON sel.selection = 'all' OR s.segment = sel.selection
  GROUP BY sel.selection
)
SELECT selection, customers, mean_recency, mean_monetary,
       printf('%.1fd', mean_recency) AS recency_label, '€' || printf('%.0f', mean_monetary) AS monetary_label
FROM k
"""

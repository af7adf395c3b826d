"""Shared pieces of the reference SQL (DuckDB dialect) that the jobs are tested against.

The SQL states each result in the most direct way - full joins of the base tables,
window ``row_number()`` over everything, correlated counts - which is fine for small
test tables and independent of how the Spark jobs are planned.
"""

from __future__ import annotations

CLEAN_LINES_CTE = """
clean AS (
  SELECT i.invoice_no, i.customer_id, i.invoice_date, l.quantity, l.unit_price, l.line_total
  FROM order_items l
  JOIN invoices i ON l.invoice_no = i.invoice_no
  JOIN customers c ON c.customer_id = i.customer_id
  WHERE i.invoice_date IS NOT NULL AND l.quantity IS NOT NULL
    AND l.unit_price IS NOT NULL AND l.line_total IS NOT NULL
)"""

METRICS_CTE = """
measures AS (
  SELECT customer_id, max(invoice_date) AS last_purchase, count(*) AS frequency,
         sum(line_total) AS monetary_gbp
  FROM clean GROUP BY customer_id
),
metrics AS (
  SELECT customer_id, last_purchase,
         CAST((epoch_us((SELECT max(last_purchase) FROM measures)) - epoch_us(last_purchase))
              // 86400000000 AS INTEGER) AS recency,
         frequency, CAST(monetary_gbp AS DECIMAL(28,2)) AS monetary_gbp
  FROM measures
)"""

RATE_CTE = """
rate_pick AS (
  SELECT coalesce((
    SELECT CASE WHEN t IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND r > 0 THEN r END FROM (
      SELECT try(CAST(json_extract(payload, '$.rates.EUR') AS DOUBLE)) AS r,
             try(json_type(json_extract(payload, '$.rates.EUR'))) AS t
      FROM rate_documents WHERE upper(trim(base)) = 'GBP'
      ORDER BY fetched_at DESC, doc_id DESC LIMIT 1)), 1.16) AS rate
)"""

SEGMENT_CASE = """CASE
    WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score >= 2 THEN 'Potential Loyalists'
    WHEN r_score >= 3 AND f_score >= 2 THEN 'At Risk'
    WHEN r_score < 3 AND f_score >= 4 THEN 'Cant Lose Them'
    WHEN r_score < 3 AND f_score >= 2 THEN 'Hibernating'
    ELSE 'Others' END"""


def bin_ctes(name: str, source: str, value: str, key: str = "customer_id", group: str | None = None) -> str:
    """CTEs ``<name>_bin(<group,> key, bin)``: value-quintile bins of ``value`` over ``source``.

    Edge j sits at position j(n-1)/5 of the sorted values (linear interpolation),
    kept five-fold so that it stays exact; bin = distinct edges e with min < e < value.
    """
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    on_g = f"a.{group} IS NOT DISTINCT FROM p.{group} AND " if group else ""
    on_gb = f"b.{group} IS NOT DISTINCT FROM p.{group} AND " if group else ""
    on_ge = f"e.{group} IS NOT DISTINCT FROM r.{group} AND " if group else ""
    return f"""
{name}_ranked AS (
  SELECT {g}{key}, {value} AS v,
         row_number() OVER ({part}ORDER BY {value}, {key}) AS rk,
         count(*) OVER ({part.strip()}) AS n
  FROM {source}
),
{name}_pos AS (
  SELECT DISTINCT {g}n, j, (j * (n - 1)) // 5 AS q, (j * (n - 1)) % 5 AS m
  FROM {name}_ranked, range(6) t(j)
),
{name}_edges AS (
  SELECT DISTINCT {"p." + group + ", " if group else ""}5 * a.v + p.m * (coalesce(b.v, a.v) - a.v) AS e, p.j
  FROM {name}_pos p
  JOIN {name}_ranked a ON {on_g}a.rk = p.q + 1
  LEFT JOIN {name}_ranked b ON {on_gb}b.rk = p.q + 2
),
{name}_min AS (
  SELECT {g}min(e) AS e0 FROM {name}_edges {"GROUP BY " + group if group else ""}
),
{name}_bin AS (
  SELECT {"r." + group + ", " if group else ""}r.{key}, r.v, count(DISTINCT e.e) AS bin
  FROM {name}_ranked r
  {"JOIN " + name + "_min mn ON mn." + group + " IS NOT DISTINCT FROM r." + group if group else "CROSS JOIN " + name + "_min mn"}
  LEFT JOIN {name}_edges e ON {on_ge}e.e > mn.e0 AND e.e < 5 * r.v
  GROUP BY ALL
)"""

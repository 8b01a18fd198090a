"""Jobs over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmart.plans import events
from sessionmart.sources.tables import read_table

PURCHASE_FUNNEL_SQL = """
WITH known AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
chains AS (
  SELECT v.user_id, v.ts::DATE AS day,
         max(CASE WHEN p.ts IS NOT NULL THEN 3 WHEN c.ts IS NOT NULL THEN 2 ELSE 1 END) AS reached
  FROM known v
  LEFT JOIN known c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
  LEFT JOIN known p ON p.user_id = c.user_id AND p.event_type = 'purchase' AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
  WHERE v.event_type = 'view' GROUP BY ALL)
SELECT day, step, event_type, count(CASE WHEN reached >= step THEN 1 END) AS users
FROM chains, (VALUES (1, 'view'), (2, 'click'), (3, 'purchase')) AS steps(step, event_type)
GROUP BY ALL"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who viewed, then clicked, then bought within a day, per day of the view."""
    return events.event_funnel(read_table(spark, data_dir, "events"), ("view", "click", "purchase"), "24 hours")

"""SQL access to the tables: named views over the lazy table plans.

``register_views`` names the tip, business and categories tables as
temporary views (registering a name again replaces it), so reports can be
written in Spark SQL; Catalyst plans them exactly like the DataFrame forms.
Parameters are bound with named markers, never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.plans import loads

# The join report in SQL: businesses above a star threshold with their category lists.
HIGH_RATED_CATEGORIES_SQL = """
SELECT b.business_id, b.name, c.cat
FROM business b JOIN business_categories c ON b.business_id = c.business_id
WHERE b.stars > :threshold
ORDER BY b.business_id
LIMIT :rows
"""


def register_views(spark: SparkSession, source_dir: str, prefix: str = "") -> dict[str, str]:
    """Register ``tip``, ``business`` and ``business_categories`` views; return their names."""
    frames = {
        "tip": loads.tip_table(spark, source_dir),
        "business": loads.business_table(spark, source_dir),
        "business_categories": loads.categories_table(spark, source_dir),
    }
    names = {}
    for name, df in frames.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names[name] = view
    return names


def high_rated_business_categories_sql(spark: SparkSession, source_dir: str, threshold: float = 4.0,
                                       rows: int = 10) -> DataFrame:
    """The category report run as parameterised Spark SQL over the registered views."""
    register_views(spark, source_dir)
    return spark.sql(HIGH_RATED_CATEGORIES_SQL, args={"threshold": float(threshold), "rows": int(rows)})

"""The standard reports as a SQL script for a relational table whose person columns are named in upper case."""

from functools import reduce

from pyspark.sql import DataFrame

from crashline.plans.scripts import StoredResults
from crashline.reports.folder import COUNTING_REPORTS, to_long_format

SAVED_REPORTS = """
-- When crashes happen; -1 stands for a missing hour.
SELECT crash_hour, count(*) AS num_crashes FROM traffic_incidents_table GROUP BY 1 ORDER BY 1;

-- Who is hurt, and how badly.
SELECT "AGE", "SEX", "INJURY_CLASSIFICATION", count(*) AS cases
FROM traffic_incidents_table
WHERE "AGE" <> -1 AND "SEX" IN ('F', 'M')
GROUP BY 1, 2, 3 ORDER BY 1, 2;

-- What protects people.
SELECT "SAFETY_EQUIPMENT", "AIRBAG_DEPLOYED", "INJURY_CLASSIFICATION", count(*) AS cases
FROM traffic_incidents_table
GROUP BY 1, 2, 3 HAVING count("INJURY_CLASSIFICATION") > 0 ORDER BY 1, 2;

-- In what weather and light.
SELECT weather_condition, lighting_condition, count(*) AS num_crashes
FROM traffic_incidents_table GROUP BY 1, 2 ORDER BY 1, 2;

-- Why.
SELECT prim_contributory_cause, "DRIVER_ACTION", "PHYSICAL_CONDITION", count(*) AS num_cases
FROM traffic_incidents_table GROUP BY 1, 2, 3 ORDER BY 1, 2, 3;

-- Whether a phone was in use; null stands for crashes without people.
SELECT "CELL_PHONE_USE", count(*) AS num_cases FROM traffic_incidents_table GROUP BY 1 ORDER BY 1;

SELECT latitude, longitude, location FROM traffic_incidents_table; -- Where, for the map.
"""


def stacked(results: StoredResults) -> DataFrame:
    """Union the stored results of SAVED_REPORTS into one long-format table, reducing the map points to a count."""
    counts = [
        to_long_format(
            results.read(statement_no), f"{statement_no} AS statement_no", name
        )
        for statement_no, name in enumerate(COUNTING_REPORTS, 1)
    ]
    point_count = results.read(len(counts) + 1).selectExpr(
        f"{len(counts) + 1} AS statement_no", "count(*) AS cases"
    )
    return reduce(DataFrame.union, counts).unionByName(
        point_count, allowMissingColumns=True
    )

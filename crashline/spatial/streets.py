"""Address-level analysis of the crash landing table. No cutoff is applied, and street names are matched exactly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from crashline.functions.blanks import blank_to_null
from crashline.functions.geo import has_valid_coordinates
from crashline.functions.injuries import is_severe
from crashline.functions.parsing import parse_digits
from crashline.operators.quantiles import cumulative_distribution, median
from crashline.operators.skew import join_lookup
from crashline.plans.cleaning import with_coordinates, with_parsed_columns
from crashline.schemas import ROW_ID

_SEGMENTS_PER_SECTION = 8
_HOUSE_NUMBERS_PER_BLOCK = 100


def find_worst_segments(crashes: DataFrame, length: int = 500) -> DataFrame:
    """Find the segment of `length` house numbers with the most crashes on each street. Ties go to the lowest start.

    To avoid skew on busy streets, each street is partitioned into fixed-size sections of house numbers.
    Each section overlaps the start of the next.
    """
    with_address = _with_address(crashes).dropna(subset=["street_name", "street_no"])
    address_counts = with_address.groupBy("street_name", "street_no").agg(
        count("*").alias("here"),
        count_if(is_severe("most_severe_injury")).alias("severe_here"),
    )
    section_length = length * _SEGMENTS_PER_SECTION
    section_expr = f"street_no DIV {section_length}"
    sections = expr(
        f"explode(sequence(greatest(street_no - {length - 1}, 0) DIV {section_length}, {section_expr}))"
    )
    window = Window.partitionBy("street_name", "section").orderBy("street_no")

    def sum_over_segment(column: str) -> Column:
        """Subtract two cumulative sums. This is far cheaper than a sliding frame, which Spark recomputes per row."""
        end_frame, start_frame = (
            window.rangeBetween(Window.unboundedPreceding, end)
            for end in (length - 1, 0)
        )
        return (
            F.sum(column).over(end_frame)
            - F.sum(column).over(start_frame)
            + col(column)
        )

    segments = address_counts.withColumn("section", sections).withColumns(
        {
            "crashes": sum_over_segment("here"),
            "severe_crashes": sum_over_segment("severe_here"),
        }
    )
    street_stats = (
        segments.filter(f"section = {section_expr}")
        .groupBy("street_name")
        .agg(
            expr(
                "max((crashes, -street_no AS earliness, street_no, severe_crashes)) AS worst"
            ),
            F.sum("here").alias("street_crashes"),
        )
    )
    return street_stats.selectExpr(
        "street_name",
        "worst.street_no AS from_no",
        f"worst.street_no + {length - 1} AS to_no",
        "worst.crashes",
        "worst.severe_crashes",
        "street_crashes",
    )


def impute_coordinates(crashes: DataFrame) -> DataFrame:
    """Impute missing coordinates as the median latitude and longitude of crashes (`donors`) on the same street block."""
    block_key = ["street_name", "block_no"]
    block_no = expr(f"street_no DIV {_HOUSE_NUMBERS_PER_BLOCK}")
    with_block = _with_address(with_coordinates(crashes)).withColumn(
        "block_no", block_no
    )
    donors = with_block.filter(has_valid_coordinates()).dropna(subset=block_key)
    coordinates = donors.unpivot(
        block_key, ["latitude", "longitude"], "axis", "degrees"
    )
    medians = (
        cumulative_distribution(coordinates, [*block_key, "axis"], "degrees")
        .groupBy(*block_key, "axis")
        .agg(F.max("total").alias("donors"), median().alias("degrees"))
    )
    block_centres = medians.groupBy(*block_key).agg(
        F.max("donors").alias("donors"),
        *(
            expr(f"max(degrees) FILTER (WHERE axis = '{axis}') AS {axis}")
            for axis in ("latitude", "longitude")
        ),
    )
    missing_coordinates = with_block.filter(~has_valid_coordinates()).select(
        ROW_ID, *block_key
    )
    return (
        join_lookup(missing_coordinates, block_centres, block_key, "left")
        .drop(*block_key)
        .fillna(0, ["donors"])
    )


def _with_address(crashes: DataFrame) -> DataFrame:
    """Parse the address columns. Blank street names and house numbers that are not 1 to 9 digits become null."""
    return with_parsed_columns(
        crashes,
        street_name=blank_to_null("street_name"),
        street_no=parse_digits("street_no", 9),
    )

"""Values at the edge of what the numeric and line jobs accept."""
from meridian.operators.signals import densest


def test_no_busiest_cell_without_cells(spark):
    cells = spark.createDataFrame([], "frequency double, ascension double, declination double, blip_count bigint")
    assert densest(cells).collect() == []

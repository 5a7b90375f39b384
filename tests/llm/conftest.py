import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Makes a DataFrame of rows in several partitions."""
    def make(rows, schema, parts=3):
        return spark.createDataFrame(rows, schema).repartition(parts)
    return make

"""The parallel JDBC extract's orchestration, against a stand-in reader (no database is started)."""

from pyspark.sql import Row

from gridspark.sources.jdbc import read_jdbc_parallel


class _Reader:
    """Records jdbc() calls; answers the bounds query with made-up values."""

    def __init__(self, lo, hi):
        self.calls = []
        self.lo, self.hi = lo, hi

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lowerBound=lowerBound,
                               upperBound=upperBound, numPartitions=numPartitions, properties=dict(properties)))
        reader = self

        class _Frame:
            def first(self_inner):
                return Row(LO=reader.lo, HI=reader.hi)

        return _Frame()


class _Session:
    def __init__(self, reader):
        self.read = reader


def test_ranges_come_from_the_database_bounds():
    reader = _Reader(3, 9000)
    read_jdbc_parallel(_Session(reader), "jdbc:x", "registry", "installed_id", 16, {"user": "u"})
    bounds, main = reader.calls
    assert "MIN(installed_id)" in bounds["table"] and "MAX(installed_id)" in bounds["table"]
    assert (main["column"], main["lowerBound"], main["upperBound"], main["numPartitions"]) == (
        "installed_id", "3", "9000", 16)
    assert main["properties"]["user"] == "u" and main["properties"]["fetchsize"] == "10000"


def test_an_empty_or_all_null_split_column_reads_in_one_piece():
    reader = _Reader(None, None)
    read_jdbc_parallel(_Session(reader), "jdbc:x", "registry", "installed_id", 16)
    assert reader.calls[1]["column"] is None and reader.calls[1]["numPartitions"] is None

"""Every file of a table folder is held against the declared schema, not only the first."""

from __future__ import annotations

import pytest

from jobsift import schemas
from jobsift.sources.tables import SchemaMismatch, read_table, stream_table, table_path

from compare import assert_same_rows, data_dir


@pytest.mark.parametrize("columns", ["cast(id as int) id, 'x' name", "id, 'x' name, 1 extra"])
@pytest.mark.parametrize("odd_first", [True, False])
def test_one_differing_file_fails_the_read(spark, scratch, columns, odd_first):
    plain = spark.range(3).selectExpr("id", "'x' name").coalesce(1)
    odd = spark.range(3).selectExpr(*columns.split(", ")).coalesce(1)
    path = f"{scratch}/table"
    for part in ([odd, plain] if odd_first else [plain, odd]):
        part.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, plain.schema)


def test_files_of_the_declared_schema_are_read_together(spark, scratch):
    plain = spark.range(3).selectExpr("id", "'x' name")
    plain.write.parquet(f"{scratch}/table")
    plain.write.mode("append").parquet(f"{scratch}/table")
    assert read_table(spark, f"{scratch}/table", plain.schema).count() == 6


@pytest.mark.parametrize("name, declared", [("snapshots", schemas.SNAPSHOTS), ("raw_cards", schemas.RAW_CARDS)])
def test_file_without_a_column_fails_batch_and_stream(spark, scratch, name, declared):
    whole = spark.read.parquet(table_path(data_dir("sf0.001"), name)).limit(5)
    for lost in declared.names:
        path = f"{scratch}/{lost}"
        whole.coalesce(1).write.parquet(path)
        assert_same_rows(read_table(spark, path, declared), [r.asDict() for r in whole.collect()])
        stream = stream_table(spark, path, declared)
        # The file that lacks the column arrives after the stream was set up.
        whole.drop(lost).coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(Exception, match=f"a file lacks the column {lost}"):
            read_table(spark, path, declared).collect()
        query = stream.writeStream.format("noop").option("checkpointLocation", f"{path}-progress").trigger(
            availableNow=True).start()
        with pytest.raises(Exception, match=f"a file lacks the column {lost}"):
            query.awaitTermination()
